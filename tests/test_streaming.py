"""Streams take in each export file once and equal the batch jobs over the same files."""

import uuid

import pytest
from pyspark.errors import StreamingQueryException

from panelspark.operators.reshape import rename_by_position
from panelspark.plans.invoices import EXPORT_COLUMNS, load_invoices, market_share, staffing_lines, typed_invoices
from panelspark.session import shared_dir
from panelspark.sources.tables import read_table
from panelspark.streaming import market_shares
from panelspark.streaming.invoice_stream import invoice_ingest_incremental_job, start_invoice_ingest
from tests.compare import diff_rows


def test_stream_ingest_matches_batch(spark, sf001):
    root = f"{shared_dir(spark)}/panelspark/test-stream-{uuid.uuid4().hex}"
    raw = read_table(spark, sf001, "staffing_invoices")
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{root}/source/part-a")
    query = start_invoice_ingest(spark, f"{root}/source/*", f"{root}/typed", f"{root}/checkpoint", raw.schema)
    query.awaitTermination()
    second.write.parquet(f"{root}/source/part-b")
    query = start_invoice_ingest(spark, f"{root}/source/*", f"{root}/typed", f"{root}/checkpoint", raw.schema)
    query.awaitTermination()
    # a restart with nothing new must not append anything twice
    query = start_invoice_ingest(spark, f"{root}/source/*", f"{root}/typed", f"{root}/checkpoint", raw.schema)
    query.awaitTermination()
    got = [tuple(r) for r in spark.read.parquet(f"{root}/typed").collect()]
    want = [tuple(r) for r in typed_invoices(load_invoices(spark, sf001)).collect()]
    assert not diff_rows(got, want)


@pytest.fixture
def exports(spark, sf001):
    """Five export files with equal lines in several of them, and the folder they arrive in."""
    root = f"{shared_dir(spark)}/panelspark/test-stream-{uuid.uuid4().hex}"
    raw = read_table(spark, sf001, "staffing_invoices").limit(4_000)
    parts = raw.union(raw.limit(300)).randomSplit([1.0] * 5, seed=11)

    def arrive(at):
        parts[at].coalesce(1).write.parquet(f"{root}/source/staffing_invoices-{at}.parquet")
        return spark.read.parquet(f"{root}/source/*")

    return root, raw.schema, arrive


def same_shares(got, lines):
    want = market_share(staffing_lines(rename_by_position(lines, EXPORT_COLUMNS)))
    assert got.dtypes == want.dtypes
    assert not diff_rows(*[[tuple(r) for r in df.collect()] for df in (got, want)])


@pytest.mark.parametrize("full_every", [100, 2])
def test_shares_are_right_after_every_arrival(spark, exports, monkeypatch, full_every):
    monkeypatch.setattr(market_shares, "FULL_EVERY", full_every)
    root, schema, arrive = exports
    keep = lambda: market_shares.keep_market_shares(spark, f"{root}/source/*", f"{root}/shares", schema)
    for at in (3, 0, 4):
        lines = arrive(at)
        same_shares(keep(), lines)
    same_shares(keep(), lines)  # nothing new
    if full_every == 100:
        written = spark.read.parquet(f"{root}/shares/shares/base=0/batch=2").select("year", "municipality").distinct().count()
        assert written < keep().select("year", "municipality").distinct().count()


def test_a_stopped_run_neither_loses_nor_repeats_lines(spark, exports, monkeypatch):
    root, schema, arrive = exports
    keep = lambda: market_shares.keep_market_shares(spark, f"{root}/source/*", f"{root}/shares", schema, max_files_per_trigger=1)
    arrive(0), arrive(1)
    add = market_shares.add_lines

    def stopped_after_writing(lines, batch, table):
        add(lines, batch, table)
        if batch == 1:
            raise RuntimeError("stopped for the test")

    monkeypatch.setattr(market_shares, "add_lines", stopped_after_writing)
    with pytest.raises(StreamingQueryException):
        keep()
    monkeypatch.setattr(market_shares, "add_lines", add)
    same_shares(keep(), spark.read.parquet(f"{root}/source/*"))
    lines = arrive(2)
    same_shares(keep(), lines)


def test_incremental_job_appends_only_new_files(spark, exports):
    root, _, arrive = exports
    for at in (2, 1):
        lines = arrive(at)
        for _ in range(2):  # the second run finds no new file
            got = invoice_ingest_incremental_job(spark, f"{root}/source")
            want = typed_invoices(rename_by_position(lines, EXPORT_COLUMNS))
            assert got.dtypes == want.dtypes and not diff_rows(*[[tuple(r) for r in df.collect()] for df in (got, want)])
