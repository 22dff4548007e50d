"""Exact deduplication through a minimal perfect hash over known digests.

The history is the set of distinct digests seen so far.  It is cut into shards
by digest; each shard is a minimal perfect hash whose slots hold the full
digest, the id of the row that stays and the number of copies.  A row is looked
up by its digest: the slot's digest is compared byte for byte, so a digest that
is not in the history never passes for one that is.  Rows without a slot are new
texts; they are grouped separately and become the next part of the history.

Two texts are equal when they are identical after every run of ASCII white
space is replaced by one space.  Null counts as the empty text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelspark.llm.stages import staged, text_or_empty
from panelspark.sources.tables import read_table

SHARD_DIGESTS = 20_000
LOOKUP_ROWS = 100_000
_NO_ID = -2 ** 63
_INDEX = "shard int, levels array<int>, taken binary, digests binary, keep_ids array<bigint>, copies array<bigint>"
_FOUND = "row struct<doc_id:bigint,digest:binary>, keep_id bigint, group_size bigint, known boolean"


def text_digest() -> Column:
    """SHA-256 of the text with white-space runs replaced by one space, as 32 bytes."""
    return F.unhex(F.sha2(F.regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256))


def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Slot of each digest at one level; ``keys`` holds a digest as four integers per row."""
    mixed = (keys[:, 0] + np.uint64(2 * level + 1) * keys[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ (mixed >> np.uint64(31)) ^ keys[:, 2]) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Level sizes, taken bits and slot number of every distinct digest.

    Digests alone in their slot at a level settle there; the others try the
    next, smaller level.  A digest's number is the count of taken bits before
    its own, so ``n`` digests fill exactly the numbers 0 to ``n - 1``."""
    keys = digests.view(">u8").astype(np.uint64).reshape(-1, 4)
    left, sizes, bits, place = np.arange(len(keys)), [], [], np.zeros(len(keys), np.int64)
    while len(left):
        size = 2 * len(left) + 1
        at = _slots(keys[left], len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        settled = alone[at]
        place[left[settled]] = at[settled] + sum(sizes)
        left = left[~settled]
        sizes.append(size)
        bits.append(alone)
    taken = np.concatenate(bits) if bits else np.zeros(0, bool)
    return sizes, taken, (np.cumsum(taken) - 1)[place]


def find_slots(digests: np.ndarray, sizes: list[int], taken: np.ndarray) -> np.ndarray:
    """Slot number of each digest, -1 where every level is empty; the caller compares the digests."""
    keys = digests.view(">u8").astype(np.uint64).reshape(-1, 4)
    rank, found, start = np.cumsum(taken) - 1, np.full(len(keys), -1, np.int64), 0
    left = np.arange(len(keys))
    for level, size in enumerate(sizes):
        at = _slots(keys[left], level, size) + start
        hit = taken[at]
        found[left[hit]] = rank[at[hit]]
        left, start = left[~hit], start + size
    return found


def _shard(shards: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int")


def winners(rows: DataFrame) -> DataFrame:
    """``digest, keep_id, copies`` of ``rows(doc_id, digest)``: the smallest id and the number of rows of each digest.

    Rows are summed before the shuffle, so a text with millions of copies costs one row a task."""
    return rows.groupBy("digest").agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))


def build_index(history: DataFrame, shards: int) -> DataFrame:
    """One row per shard with the perfect hash over the distinct digests of ``history(digest, keep_id, copies)``."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        digests = np.frombuffer(b"".join(group["digest"]), np.uint8).reshape(-1, 32)
        sizes, taken, slot = perfect_hash(digests)
        order = np.argsort(slot)
        return pd.DataFrame({"shard": [group["shard"].iloc[0]], "levels": [sizes], "taken": [np.packbits(taken).tobytes()],
                             "digests": [digests[order].tobytes()], "keep_ids": [group["keep_id"].to_numpy()[order]],
                             "copies": [group["copies"].to_numpy()[order]]})

    # pandas would turn ids beside a null into floats and round large ones
    slots = history.select("digest", F.coalesce("keep_id", F.lit(_NO_ID)).alias("keep_id"), "copies", _shard(shards).alias("shard"))
    return slots.groupBy("shard").applyInPandas(pack, _INDEX)


def look_up(rows: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """``rows(doc_id, digest)`` with ``keep_id``, ``group_size`` and whether the digest is ``known``.

    Shards with many rows are split into pieces that each get a copy of the
    shard's index, so copies of one text spread over many tasks, with or without ids."""
    keyed = rows.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), "digest", _shard(shards).alias("shard"),
                        F.xxhash64(F.monotonically_increasing_id()).alias("deal"))
    pieces = keyed.groupBy("shard").agg(F.ceil(F.count(F.lit(1)) / LOOKUP_ROWS).cast("int").alias("pieces"))
    dealt = (keyed.join(pieces, "shard")
             .select("shard", F.pmod("deal", F.col("pieces")).cast("int").alias("piece"), "doc_id", "digest"))
    copies = (pieces.join(index, "shard", "left").withColumnRenamed("shard", "of_shard")
              .withColumn("of_piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))))

    def match(group: pd.DataFrame, slots: pd.DataFrame) -> pd.DataFrame:
        digests = np.frombuffer(b"".join(group["digest"]), np.uint8).reshape(-1, 32)
        # a piece may get no rows, and an empty column needs its type told
        row = pd.Series(group[["doc_id", "digest"]].to_dict("records"), dtype=object)
        out = pd.DataFrame({"row": row, "keep_id": _NO_ID, "group_size": 0, "known": False})
        if len(slots) and len(group) and slots["levels"].iloc[0] is not None:
            s = slots.iloc[0]
            taken = np.unpackbits(np.frombuffer(s["taken"], np.uint8), count=int(sum(s["levels"]))).astype(bool)
            at = find_slots(digests, list(s["levels"]), taken)
            held = np.frombuffer(s["digests"], np.uint8).reshape(-1, 32)
            known = (at >= 0) & (held[at] == digests).all(axis=1)
            out["known"] = known
            out["keep_id"] = np.where(known, np.asarray(s["keep_ids"])[at], _NO_ID)
            out["group_size"] = np.where(known, np.asarray(s["copies"])[at], 0)
        return out

    found = dealt.groupBy("shard", "piece").cogroup(copies.groupBy("of_shard", "of_piece")).applyInPandas(match, _FOUND)
    return found.select(F.when(F.col("row.doc_id") != _NO_ID, F.col("row.doc_id")).alias("doc_id"), "row.digest", F.when(F.col("known") & (F.col("keep_id") != _NO_ID), F.col("keep_id")).alias("keep_id"), "group_size", "known")


def _shards(rows: DataFrame) -> int:
    return 1 + rows.count() // SHARD_DIGESTS


def first_copies(rows: DataFrame) -> DataFrame:
    """``winners`` of the stored table ``rows(doc_id, digest)``, found by looking the later half up in the earlier one.

    Later rows whose digest has a slot only add to its copies; the others are
    grouped among themselves.  Rows without an id count as later."""
    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    early = F.coalesce(F.col("doc_id") <= F.lit(middle).cast("bigint"), F.lit(False))
    history = staged(winners(rows.filter(early)), "history")
    shards = _shards(history)
    later = staged(look_up(rows.filter(~early), build_index(history, shards), shards), "later")
    repeats = later.filter("known").groupBy("digest").agg(F.count(F.lit(1)).alias("more"))
    grown = history.join(repeats, "digest", "left").select("digest", "keep_id", (F.col("copies") + F.coalesce("more", F.lit(0))).alias("copies"))
    return grown.unionByName(winners(later.filter("NOT known")))


def deduplicate(docs: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``history`` holds documents that were accepted before; texts it has are
    repeats, and the row of the history stays.  Other texts are grouped among
    themselves, and the smallest ``doc_id`` stays.  ``group_size`` counts the
    rows of the set that ``keep_id`` belongs to.  A row without an id can only
    be kept in a group where no row has one.  Rows that repeat an id and a text
    are judged alike."""
    rows = staged(docs.select("doc_id", text_digest().alias("digest")), "digests")
    repeats = None
    if history is not None:
        known = staged(winners(history.select("doc_id", text_digest().alias("digest"))), "accepted")
        shards = _shards(known)
        seen = staged(look_up(rows, build_index(known, shards), shards), "seen")
        repeats, rows = seen.filter("known"), seen.filter("NOT known").select("doc_id", "digest")
    first = staged(first_copies(rows), "first-copies")
    shards = _shards(first)
    fresh = look_up(rows, build_index(first, shards), shards).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
    out = fresh if repeats is None else fresh.unionByName(repeats.withColumn("kept", F.lit(False)))
    return out.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def keep_first_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, all columns unchanged; one row of every text, whether its id is null or repeated."""
    rows = staged(docs.select("doc_id", text_digest().alias("digest")), "digests")
    kept = first_copies(rows).select(F.col("keep_id").alias("_kept_id"), F.col("digest").alias("_kept_digest"))
    same = F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col("_text_digest") == F.col("_kept_digest"))
    return (docs.withColumn("_text_digest", text_digest()).join(kept, same, "left_semi")
            .dropDuplicates(["doc_id", "_text_digest"]).drop("_text_digest"))


def exact_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts of the whole ``documents`` table and which row of each stays."""
    return deduplicate(read_table(spark, tables_dir, "documents"))
