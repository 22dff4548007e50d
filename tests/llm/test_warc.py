import datetime as dt
import gzip
import hashlib
import random
import zlib

import pytest

from panelspark.llm.warc import GzipMember, PlainRecord, archive_listing, complete_records, read_archives, record_member

DATE = dt.datetime(2024, 5, 6, 7, 8, 9)


def expected(rows):
    largest = {}
    for i, _, html in rows:
        data = (html or "").encode()
        if i is not None and len(data) >= 1000:
            largest[data] = max(i, largest.get(data, i))
    out = []
    for i, _, html in rows:
        data = (html or "").encode()
        first = largest.get(data) if i is not None else None
        revisit = first is not None and first != i
        out.append((i, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", first if revisit else None))
    return sorted(out, key=str)


def test_round_trip(spark, tmp_path):
    rng = random.Random(1)
    text = lambda n: "".join(rng.choices("abcdefghij <>/æ€", k=n))
    common, other = text(3000), text(999 - 40) + "x" * 41
    rows = [(i, f"http://a.example/{i}?q=ø b", text(rng.randrange(3000))) for i in range(100)]
    rows += [(200 + i, None, common) for i in range(60)] + [(300, "u", common[:900]), (301, "u", common[:900]), (302, "u", other), (303, "u", other)]
    rows += [(400, None, None), (401, "", ""), (None, "u", common), (None, "u", None), (259, None, common), (-5, "a\r\nWARC-Type: x", common)]
    pages = spark.createDataFrame([(*r, 1, "x") for r in rows], "page_id bigint, url string, html string, payload int, key string").repartition(4)
    got = archive_listing(pages, str(tmp_path / "a"), DATE)
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)
    records = {r.record_id: r for r in read_archives(spark, str(tmp_path / "a")).collect()}
    assert bytes(records["urn:page:7"].payload).decode() == rows[7][2] and records["urn:page:7"].date == "2024-05-06T07:08:09Z"
    assert records["urn:page:200"].payload is None and records["urn:page:400"].target_uri is None


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert archive_listing(pages, str(tmp_path / "a"), DATE).count() == 0


def stored(record):
    """A member that holds ``record`` uncompressed, so that marks inside it stay visible."""
    packer = zlib.compressobj(0, zlib.DEFLATED, 31)
    return packer.compress(record) + packer.flush()


def false_marks(rng, size):
    return b"".join(GzipMember.MARK + rng.randbytes(rng.randrange(40)) for _ in range(size))


@pytest.mark.parametrize("block", [700, 4096, 1 << 20])
def test_false_marks_and_range_ends(spark, tmp_path, block):
    rng = random.Random(block)
    payloads = [false_marks(rng, rng.randrange(60)) for _ in range(80)]
    members = [stored(gzip.decompress(record_member(f"r{i}", None, p, hashlib.sha1(p).digest(), None, "d"))) for i, p in enumerate(payloads)]
    (tmp_path / "x.warc").write_bytes(b"".join(members))
    (tmp_path / "y.warc").write_bytes(b"".join(members[:3]))
    was = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(block))
    try:
        rows = read_archives(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", was)
    assert sorted((r.record_id, bytes(r.payload)) for r in rows) == sorted(
        (f"r{i}", p) for i, p in [*enumerate(payloads), *enumerate(payloads[:3])])


def test_plain_and_named_gz(spark, tmp_path):
    payloads = [b"one WARC/1.0\r\n\r\n two", b"", b"x" * 5000]
    members = [record_member(f"r{i}", "http://a", p, hashlib.sha1(p).digest(), None, "d") for i, p in enumerate(payloads)]
    for name, data in (("a.warc", b"".join(map(gzip.decompress, members))), ("b.warc.gz", b"".join(members))):
        (tmp_path / name).write_bytes(data)
        rows = read_archives(spark, str(tmp_path / name), framing=PlainRecord).collect()
        assert sorted((r.record_id, bytes(r.payload)) for r in rows) == [(f"r{i}", p) for i, p in enumerate(payloads)]


def test_damaged_data_is_reported(spark, tmp_path):
    members = [record_member(f"r{i}", None, b"abc" * 400, b"", None, "d") for i in range(3)]
    (tmp_path / "x.warc").write_bytes(members[0] + members[1][:60] + members[2] + members[0][:50])  # cut short for the test
    rows = read_archives(spark, str(tmp_path)).collect()
    assert sorted(r.record_type for r in rows) == ["damaged", "damaged", "response", "response"]
    assert {r.record_id for r in rows} == {"r0", "r2", None}


def test_candidates_that_were_taken_can_begin_records():
    member = record_member("r", None, b"abc", b"", None, "d")
    short = GzipMember.MARK + b"\0\0\0"  # looks like a header until more bytes arrive
    assert [complete for complete, _ in complete_records([short, member], GzipMember)] == [False, True]
