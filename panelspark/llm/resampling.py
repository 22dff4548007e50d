"""Documents drawn so that their word runs resemble a target collection.

Features are runs of one to three words, hashed into buckets.  A bucket's gain
is the log ratio of its share in the target texts to its share in all
documents, and a document's weight is the sum of its features' gains.  Adding
Gumbel noise to the weights and keeping the highest scores draws documents
without replacement in proportion to their importance.

Texts go through Arrow kernels: lower case, split at separators, flatten, and
encode as a dictionary.  Shifted dictionary indices give the runs; each distinct
run is hashed once, and its gain is taken for every occurrence and summed per
document.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelspark.llm.stages import staged
from panelspark.operators.ranking import number_rows
from panelspark.sources.tables import read_table

BUCKETS = 10_000
RUN_WORDS = 3
#: Documents with fewer words take no part in the draw.
LEAST_WORDS = 20
DRAWN_PERCENT = 5
SEED = 42
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Text handled at a time, in bytes; a longer text is handled alone.
SLICE_BYTES = 4_000_000


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in parts of at most ``size`` bytes, or of one text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(ends, done + size, side="right")))
        yield texts.slice(at, end - at)
        at = end


def _encoded(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values, and each element's place among them."""
    found = pc.dictionary_encode(pa.array(codes))
    return found.dictionary.to_numpy(), found.indices.to_numpy().astype(np.int64)


def word_runs(texts: pa.Array) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """Words per text, and for runs of 1, 2 and 3 words ``(buckets, run, text)``: the bucket of
    every distinct run, and for every occurrence its run and its text.  Null texts have no words."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), SEPARATORS)
    owner = pc.list_parent_indices(lists).to_numpy()
    flat = pc.list_flatten(lists)
    real = pc.not_equal(flat, "")  # separators at either end of a text leave empty words
    owner, flat = owner[real.to_numpy(zero_copy_only=False)], flat.filter(real)
    encoded = pc.dictionary_encode(flat)
    word = encoded.indices.to_numpy().astype(np.int64)
    words = [w.encode() for w in encoded.dictionary.to_pylist()]
    following = [b" " + w for w in words]
    run, checks, found = word, list(map(crc32, words)), []
    for length in range(1, RUN_WORDS + 1):
        if length > 1:
            # a run and the word after it, where both are in one text
            inside = np.flatnonzero(owner[length - 1:] == owner[:len(owner) - length + 1])
            pairs, places = _encoded(run[inside] * len(words) + word[inside + length - 1])
            before, after = np.divmod(pairs, max(1, len(words)))
            checks = [crc32(following[b], checks[a]) for a, b in zip(before.tolist(), after.tolist())]
            run = np.zeros(len(owner), np.int64)
            run[inside] = places
        else:
            inside, places = np.arange(len(word)), word
        found.append((np.array(checks, np.int64) % BUCKETS, places, owner[inside]))
    return np.bincount(owner, minlength=len(texts)), found


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """Occurrences per bucket over every ``text``; a task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                for buckets, run, _ in word_runs(part)[1]:
                    counts += np.bincount(buckets[run], minlength=BUCKETS)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"bucket": used.astype(np.int32), "n": counts[used]})

    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's smoothed share in ``target`` to that in ``source``."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log(float((t + 1) * all_source) / float((s + 1) * all_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` for every row of ``docs``."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for part in slices(batch.column("text")):
                n_words, runs = word_runs(part)
                features, weight = np.zeros(len(part), np.int64), np.zeros(len(part), np.int64)
                for buckets, run, owner in runs:
                    starts = np.flatnonzero(np.diff(owner, prepend=-1))
                    if len(starts):
                        weight[owner[starts]] += np.add.reduceat(gains[buckets][run], starts)
                        features += np.bincount(owner, minlength=len(part))
                parts.append((n_words, features, weight))
            if parts:
                n_words, features, weight = map(np.concatenate, zip(*parts))
                yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": n_words.astype(np.int64),
                                                  "n_features": features, "weight": weight})

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def resample(docs: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT, seed: int = SEED) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``docs``.

    Both tables need a ``text`` column.  ``rank`` numbers the drawn documents:
    ``percent`` of those with at least ``LEAST_WORDS`` words, highest scores
    first, equal ones by smaller id; it is null for all others.  The noise of a
    document depends on its id and ``seed`` alone.  Null and empty texts weigh 0.
    Repeated rows count each, and rows without an id share one noise."""
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    takes_part = F.col("n_words") >= LEAST_WORDS
    scored = staged(document_weights(docs, gains).select("doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"),
                                                         takes_part.alias("takes_part")), "weights")
    drawn = scored.where("takes_part").count() * percent // 100
    ranked = number_rows(scored, [("takes_part", True), ("score", True), ("doc_id", False)], "rank")
    return ranked.select("doc_id", "n_features", "weight", "score",
                         F.when(F.col("rank") <= drawn, F.col("rank").cast("bigint")).alias("rank"))


def resampling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents drawn to resemble the ``benchmark`` texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
