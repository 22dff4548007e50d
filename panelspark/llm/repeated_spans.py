"""Removal of text that repeats anywhere in the corpus, by sorting suffixes.

Every byte covered by a string of ``WIDTH`` bytes that also starts somewhere
else goes.  Sorting the suffixes of the whole corpus would move each byte
``WIDTH`` times, so suffixes travel in spans.  The smallest hash among a
string's ``LEAD``-byte substrings marks its leading token; equal strings have
equal leading tokens at equal places.  Neighbouring suffixes that share their
token form one span, and a token that occurs once in the corpus cannot lead a
repeated string, so its span stays at home.

The other spans are range-partitioned by leading token with sampled splitters.
Equal tokens never part, so no comparison crosses a boundary between buckets.
In a bucket, all suffixes are sorted by multikey sort, ``STEP`` bytes at a time,
and only those still equal to another one go on to the next key.  Suffixes left
after the last key repeat.  Tokens that lead more than ``HOT_SPANS`` spans would
fill a bucket; their suffixes are counted by fingerprint instead, with sums
before the shuffle.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelspark.llm.stages import staged, text_or_empty
from panelspark.sources.tables import read_table

WIDTH, LEAD, STEP = 200, 32, 40
SEGMENT = 4_000_000
BUCKET_ROWS = 20_000
HOT_SPANS = 50_000
#: Bits of the broadcast filter of repeated tokens: 16 a token, at most 64 MB in all.
MOST_BITS = 2 ** 29
_PLACE = np.uint64(2 ** 24 - 1)
_SPANS = "doc bigint, start bigint, size int, token bigint, copies int, span binary"
_RANGES = "doc bigint, start bigint, stop bigint"


def fingerprints(data: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """64-bit hash of the ``width`` bytes from every position, built by doubling."""
    part, size, whole, done = (data.astype(np.uint64) + np.uint64(seed + 1)) * np.uint64(0x9E3779B97F4A7C15), 1, None, 0
    while True:
        if width & size:
            whole = part if whole is None else _joined(whole, part[done:])
            done += size
        if done == width:
            return whole
        part, size = _joined(part, part[size:]), 2 * size


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n = min(len(left), len(right))
    mixed = left[:n] * np.uint64(0xD6E8FEB86659FD93) + right[:n]
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(0xC2B2AE3D27D4EB4F)


def spans_of(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First suffix, number of suffixes and leading token of every span in texts that end at ``ends``."""
    if len(data) < WIDTH:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    tokens = fingerprints(data, LEAD)
    lowest = (tokens & ~_PLACE) | np.arange(len(tokens), dtype=np.uint64)
    reach, size = WIDTH - LEAD + 1, 1
    while 2 * size <= reach:
        lowest, size = np.minimum(lowest[:-size], lowest[size:]), 2 * size
    lowest = np.minimum(lowest[:len(lowest) - (reach - size)], lowest[reach - size:])
    left = np.repeat(ends, np.diff(ends, prepend=0))[:len(lowest)] - np.arange(len(lowest))
    whole = np.flatnonzero(left >= WIDTH)
    at = (lowest[whole] & _PLACE).astype(np.int64)
    first = np.flatnonzero((np.diff(at, prepend=-1) != 0) | (np.diff(whole, prepend=-2) != 1))
    return whole[first], np.diff(np.append(first, len(whole))), tokens[at[first]].view(np.int64)


def _segments(batch: pd.DataFrame) -> Iterator[tuple[bytes, np.ndarray, np.ndarray, np.ndarray]]:
    """Texts joined into buffers of bounded size: bytes, ends, documents and offsets of the parts.

    Long texts are cut so that each suffix starts in one part and is whole there."""
    parts, size = [], 0

    def joined():
        return (b"".join(p for _, _, p in parts), np.cumsum([len(p) for _, _, p in parts]),
                np.array([d for d, _, _ in parts], np.int64), np.array([o for _, o, _ in parts], np.int64))

    for doc, text in zip(batch["doc"], batch["text"]):
        data = text.encode("utf-8", "replace")
        for at in range(0, len(data) - WIDTH + 1, SEGMENT):
            part = data[at:at + SEGMENT + WIDTH - 1]
            parts.append((doc, at, part))
            size += len(part)
            if size >= SEGMENT:
                yield joined()
                parts, size = [], 0
    if parts:
        yield joined()


def _tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for data, ends, _, _ in _segments(batch):
            token, count = np.unique(spans_of(np.frombuffer(data, np.uint8), ends)[2], return_counts=True)
            yield pd.DataFrame({"token": token, "spans": count})


def _filter_bits(tokens: DataFrame, bits: int) -> np.ndarray:
    """Bitmap of ``bits`` bits with a bit set for every token; built in blocks on the executors."""
    block = min(bits, 2 ** 23)

    def mark(group: pd.DataFrame) -> pd.DataFrame:
        marked = np.zeros(block, bool)
        marked[group["bit"].to_numpy() % block] = True
        return pd.DataFrame({"block": [int(group["bit"].iloc[0]) // block], "marks": [np.packbits(marked).tobytes()]})

    bit = F.col("token").bitwiseAND(bits - 1)
    found = (tokens.select(bit.alias("bit")).distinct().groupBy(F.floor(F.col("bit") / block))
             .applyInPandas(mark, "block int, marks binary").collect())
    out = np.zeros(bits // 8, np.uint8)
    for row in found:
        out[row["block"] * block // 8:(row["block"] + 1) * block // 8] = np.frombuffer(row["marks"], np.uint8)
    return out


def _marked(bitmap: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    bit = tokens & (8 * len(bitmap) - 1)
    return (bitmap[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1


def repeated_suffixes(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """The ``suffixes`` of ``data`` whose first ``WIDTH`` bytes equal another one's, by multikey sort."""
    keys = fingerprints(data, STEP)
    group = np.zeros(len(suffixes), np.int64)
    for depth in range(0, WIDTH, STEP):
        key = keys[suffixes + depth]
        order = np.lexsort((key, group)) if depth else np.argsort(key)
        suffixes, key, group = suffixes[order], key[order], group[order]
        new = np.ones(len(suffixes), bool)
        new[1:] = (key[1:] != key[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new) - 1
        shared = np.bincount(group, minlength=1)[group] > 1
        suffixes, group = suffixes[shared], group[shared]
    return suffixes


def _bucket(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated ranges of a bucket's spans; all spans of a leading token are in ``rows``."""
    rows = rows.assign(stop=rows["start"] + rows["size"])
    known = rows["span"].isna().to_numpy()
    out = [rows.loc[known, ["doc", "start", "stop"]]]
    rows = rows[~known]
    if len(rows):
        same, _ = pd.factorize(rows["span"])
        settled = np.bincount(same, weights=rows["copies"])[same] > 1
        out.append(rows.loc[settled, ["doc", "start", "stop"]])
        # one span of each text meets the others of its token
        first = ~rows.assign(same=same).duplicated("same").to_numpy()
        rows, settled = rows[first], settled[first]
        contested = rows.duplicated("token", keep=False).to_numpy()
        rows, settled = rows[contested], settled[contested]
    if len(rows):
        sizes = rows["size"].to_numpy().astype(np.int64)
        begin = np.cumsum(sizes) - sizes
        counts = sizes - WIDTH + 1
        owner = np.repeat(np.arange(len(rows)), counts)
        suffixes = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + begin[owner]
        found = np.sort(repeated_suffixes(np.frombuffer(b"".join(rows["span"]), np.uint8), suffixes))
        owner = np.searchsorted(begin, found, side="right") - 1
        found, owner = found[~settled[owner]], owner[~settled[owner]]
        if len(found):
            cut = np.flatnonzero((np.diff(found, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
            last = np.append(cut[1:], len(found)) - 1
            at = owner[cut]
            shift = rows["start"].to_numpy()[at] - begin[at]
            out.append(pd.DataFrame({"doc": rows["doc"].to_numpy()[at], "start": found[cut] + shift, "stop": found[last] + shift + WIDTH}))
    return pd.concat(out, ignore_index=True)


def _buckets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Work through a sorted partition in parts that end between two tokens."""
    waiting, rows = [], 0
    for batch in batches:
        waiting.append(batch)
        rows += len(batch)
        if rows >= BUCKET_ROWS:
            held = pd.concat(waiting, ignore_index=True)
            done = int(held["token"].searchsorted(held["token"].iloc[-1]))
            if done:
                yield _bucket(held[:done])
            waiting, rows = [held[done:]], len(held) - done
    if rows:
        yield _bucket(pd.concat(waiting, ignore_index=True))


def repeated_ranges(texts: DataFrame, hot_spans: int = HOT_SPANS) -> DataFrame:
    """``doc, start, stop``: byte ranges of ``texts(doc, text)`` that repeat; ranges may overlap."""
    spark = texts.sparkSession
    tokens = staged(texts.mapInPandas(_tokens, "token bigint, spans bigint").groupBy("token").agg(F.sum("spans").alias("spans"))
                    .filter("spans > 1"), "repeated-tokens")
    count = tokens.agg(F.count(F.lit(1)).alias("all"), F.coalesce(F.sum((F.col("spans") > hot_spans).cast("long")), F.lit(0)).alias("hot")).first()
    bits = lambda n: min(MOST_BITS, 1 << max(10, (16 * n).bit_length()))
    repeated = spark.sparkContext.broadcast(_filter_bits(tokens, bits(count["all"])))
    hot = spark.sparkContext.broadcast(_filter_bits(tokens.filter(F.col("spans") > hot_spans), bits(count["hot"])))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, ends, docs, offsets in _segments(batch):
                first, suffixes, token = spans_of(np.frombuffer(data, np.uint8), ends)
                chosen = _marked(repeated.value, token) & ~_marked(hot.value, token)
                first, size, token = first[chosen], suffixes[chosen] + WIDTH - 1, token[chosen]
                part = np.searchsorted(ends, first, side="right")
                start = first - np.concatenate([[0], ends])[part] + offsets[part]
                spans = [data[a:a + n] for a, n in zip(first.tolist(), size.tolist())]
                copies = Counter(spans)
                # texts that repeat within the buffer are sent once; the ranges of all of them are known
                again = np.fromiter((copies[s] > 1 for s in spans), bool, len(spans))
                frame = pd.DataFrame({"doc": docs[part], "start": start, "size": size, "token": token, "copies": 1, "span": spans})
                if again.any():
                    once = frame[again].drop_duplicates("span").assign(copies=2)
                    frame = pd.concat([frame[~again], once, frame[again].assign(span=None, token=frame["start"] * 0x9E3779B9 ^ frame["doc"])])
                yield frame

    ranges = (texts.mapInPandas(cut, _SPANS).repartitionByRange("token").sortWithinPartitions("token")
              .mapInPandas(_buckets, _RANGES))
    return ranges.union(_hot_ranges(texts, hot)) if count["hot"] else ranges


def _hot_ranges(texts: DataFrame, hot) -> DataFrame:
    """Ranges of suffixes with very frequent leading tokens, counted by fingerprint."""

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data, ends, docs, offsets in _segments(batch):
                data = np.frombuffer(data, np.uint8)
                first, suffixes, token = spans_of(data, ends)
                chosen = _marked(hot.value, token)
                counts = suffixes[chosen]
                at = np.arange(counts.sum()) + np.repeat(first[chosen] - np.cumsum(counts) + counts, counts)
                part = np.searchsorted(ends, at, side="right")
                yield pd.DataFrame({"doc": docs[part], "start": at - np.concatenate([[0], ends])[part] + offsets[part],
                                    "high": fingerprints(data, WIDTH)[at].view(np.int64), "low": fingerprints(data, WIDTH, 9)[at].view(np.int64)})

    found = staged(texts.mapInPandas(windows, "doc bigint, start bigint, high bigint, low bigint"), "hot-suffixes")
    again = found.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").drop("n")
    return found.join(again, ["high", "low"], "left_semi").select("doc", "start", (F.col("start") + WIDTH).alias("stop"))


def _removed(ranges: list, size: int) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(stop, merged[-1][1]))
        else:
            merged.append((start, min(stop, size)))
    return merged


def _cleaned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, starts, stops in zip(batch["doc_id"], batch["text"], batch["starts"], batch["stops"]):
            data = text.encode("utf-8", "replace")
            ranges = _removed(list(zip(starts.tolist(), stops.tolist())), len(data)) if starts is not None else []
            kept, at = [], 0
            for start, stop in ranges:
                kept.append(data[at:start])
                at = stop
            kept = b"".join([*kept, data[at:]])
            rows.append((doc_id, len(data), len(data) - len(kept), len(ranges), hashlib.sha256(kept).hexdigest(), kept))
        yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def _doc() -> Column:
    # tells apart rows that repeat an id or have none
    return F.xxhash64("doc_id", text_or_empty())


def remove_repeats(docs: DataFrame, hot_spans: int = HOT_SPANS) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` for every row of ``docs``.

    ``kept`` holds the remaining bytes.  A null text counts as empty; texts
    under ``WIDTH`` bytes stay whole.  A row that repeats an id and a text is
    another place where the text starts, so both are emptied."""
    texts = docs.select(_doc().alias("doc"), text_or_empty().alias("text"))
    ranges = repeated_ranges(texts, hot_spans).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return (docs.select("doc_id", _doc().alias("doc"), text_or_empty().alias("text")).join(ranges, "doc", "left")
            .select("doc_id", "text", F.col("ranges.start").alias("starts"), F.col("ranges.stop").alias("stops"))
            .mapInPandas(_cleaned, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"))


def repeated_spans_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each whole text of ``documents`` without repeated strings."""
    return remove_repeats(read_table(spark, tables_dir, "documents")).drop("kept")
