"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

A document's set is its distinct five-word shingles.  Each set gets ``HASHES``
minima.  Bands of ``ROWS`` minima bring candidates together; of every minimum
only the lowest ``BITS`` bits are kept and packed into eight integers, and
counting equal groups of bits, corrected for chance agreement, estimates the
similarity of two sets.  Candidates far below the threshold go; the others are
confirmed on their full sets.

Sets that are equal are represented by one document.  To avoid all pairs in a
large bucket, every member is first compared with a few of its buckets' leaders.
Members outside their bucket's largest component then meet other members of it,
one a turn.  The few still outside are compared with all of the bucket, so no
link between two components is missed.  In large buckets this happens by blocks:
a document travels once to each block of members and finds its overlap with all
of them through an index of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelspark.llm.components import components
from panelspark.llm.stages import staged, text_or_empty
from panelspark.sources.tables import read_table

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
HASHES, ROWS, BITS = 128, 4, 4
# estimates of a pair at the threshold fall below this once in about 100,000 cases
LEAST_ESTIMATE = 0.58
LEADER_ROWS = 500
#: Leaders that a member is compared with at first; what they miss is found among open buckets.
LEADERS = 8
#: Times that members outside a bucket's largest component meet one more of its members before they meet all.
TURNS = 2
#: Buckets with more members are searched by blocks, each of at most about so many members and shingles.
SMALL_BUCKET = 50
BLOCK_MEMBERS, BLOCK_SHINGLES = 500, 4_000_000
_NIBBLES = 0x1111111111111111
_SIGNATURE = "doc_id bigint, n_shingles bigint, set_hash binary, low_bits array<bigint>, bands array<bigint>"

_random = np.random.default_rng(20)
_FACTORS = (_random.integers(0, 2 ** 32, HASHES, np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _random.integers(0, 2 ** 32, HASHES, np.uint32)[:, None]
_BAND_FACTORS = _random.integers(0, 2 ** 64, (HASHES // ROWS, ROWS), np.uint64) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles.

    Words are runs of anything but ASCII white space, with A to Z lower-cased.
    A text of fewer than five words has one shingle, a text without words none."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(each))
    mixed = np.full(len(each) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ each[i:len(each) - width + 1 + i]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def signature(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed low bits and band keys of a set that is not empty."""
    short = (found >> np.uint64(16)).astype(np.uint32)
    minima = np.full(HASHES, 2 ** 32 - 1, np.uint32)
    for at in range(0, len(short), 4_096):
        np.minimum(minima, (short[None, at:at + 4_096] * _FACTORS + _SHIFTS).min(axis=1), out=minima)
    # remix first: the low bits of a minimum should say nothing about its size
    low = ((minima * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BITS)).astype(np.uint64).reshape(-1, 64 // BITS)
    packed = np.bitwise_or.reduce(low << np.arange(0, 64, BITS, dtype=np.uint64), axis=1)
    bands = (minima.astype(np.uint64).reshape(-1, ROWS) + np.uint64(1)) * _BAND_FACTORS
    bands = bands ^ (bands >> np.uint64(29))
    return packed.view(np.int64), (bands.sum(axis=1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93)).view(np.int64)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            found = shingles(text)
            low, bands = signature(found) if len(found) else (None, None)
            rows.append((doc_id, len(found), xxhash.xxh3_128_digest(found.tobytes()), low, bands))
        yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_hash", "low_bits", "bands"])


def estimate(a: str, b: str) -> Column:
    """Similarity of two packed signatures: the share of equal bit groups, less those equal by chance."""
    differing = " + ".join(
        f"bit_count(({x} | shiftrightunsigned({x}, 1) | shiftrightunsigned({x}, 2) | shiftrightunsigned({x}, 3)) & {_NIBBLES}L)"
        for x in (f"({a}[{i}] ^ {b}[{i}])" for i in range(HASHES * BITS // 64)))
    return (1 - F.expr(differing) / HASHES - 2.0 ** -BITS) / (1 - 2.0 ** -BITS)


def _confirm(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by leader, each leader's own text before its members': keep true links."""
    leader, own = None, None
    for batch in batches:
        linked = []
        for a, member, b, text in zip(batch["a"], batch["member"], batch["b"], batch["text"]):
            found = shingles(text)
            if not member:
                leader, own = a, found
            elif leader == a:
                shared = len(np.intersect1d(own, found, assume_unique=True))
                if 100 * shared >= THRESHOLD_PERCENT * (len(own) + len(found) - shared):
                    linked.append((a, b))
        yield pd.DataFrame(linked, columns=["a", "b"])


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs(a, b)`` whose full sets reach the threshold.

    Members travel to their leader ``a`` in parts of about ``LEADER_ROWS``, each with a
    copy of the leader's text, so a leader with many members is no hot key."""
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / LEADER_ROWS).cast("int").alias("parts"))
    members = (pairs.join(parts, "a").join(texts.select(F.col("doc_id").alias("b"), "text"), "b")
               .select("a", F.pmod(F.xxhash64("b"), F.col("parts")).cast("int").alias("part"), F.lit(1).alias("member"), "b", "text"))
    leaders = (parts.join(texts.select(F.col("doc_id").alias("a"), "text"), "a")
               .select("a", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("member"),
                       F.col("a").alias("b"), "text"))
    return (members.union(leaders).repartition("a", "part").sortWithinPartitions("a", "part", "member")
            .mapInPandas(_confirm, "a bigint, b bigint"))


class Block:
    """Members with their components, indexed by shingle."""

    def __init__(self, members: list[tuple[int, int, np.ndarray]]):
        self.nodes, self.components = (np.array([m[i] for m in members], np.int64) for i in (0, 1))
        self.sizes = np.array([len(m[2]) for m in members], np.int64)
        found = np.concatenate([m[2] for m in members])
        order = np.argsort(found, kind="stable")
        self.found, self.owner = found[order], np.repeat(np.arange(len(members)), self.sizes)[order]
        self.pivot = members[0][2]
        self.from_pivot = 1 - self.similarity(self.pivot)

    def shared(self, own: np.ndarray) -> np.ndarray:
        """Shingles that each member shares with the set ``own``."""
        first, end = np.searchsorted(self.found, own, "left"), np.searchsorted(self.found, own, "right")
        counts = end - first
        places = np.arange(counts.sum()) + np.repeat(first - np.cumsum(counts) + counts, counts)
        return np.bincount(self.owner[places], minlength=len(self.nodes))

    def similarity(self, own: np.ndarray) -> np.ndarray:
        shared = self.shared(own)
        return shared / (self.sizes + len(own) - shared)

    def links(self, component: int, own: np.ndarray) -> list[int]:
        """One member per other component that the set ``own`` is linked with.

        Jaccard distance is a metric, so a set too far from the pivot for every
        member's distance to it needs no further look."""
        shared = len(np.intersect1d(self.pivot, own, assume_unique=True))
        distance = 1 - shared / (len(self.pivot) + len(own) - shared)
        if (distance - self.from_pivot > 1 - THRESHOLD_PERCENT / 100 + 1e-9).all():
            return []
        shared = self.shared(own)
        near = (100 * shared >= THRESHOLD_PERCENT * (self.sizes + len(own) - shared)) & (self.components != component)
        return self.nodes[near][np.unique(self.components[near], return_index=True)[1]].tolist()


def _search_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by block, members before the documents that look for them."""
    key, members, block = None, [], None
    for batch in batches:
        linked = []
        for root, part, asks, node, component, text in zip(*(batch[c] for c in ("root", "part", "asks", "node", "component", "text"))):
            if (root, part) != key:
                key, members, block = (root, part), [], None
            if not asks:
                members.append((node, component, shingles(text)))
            else:
                block = block or Block(members)
                linked += [(node, other) for other in block.links(component, shingles(text))]
        yield pd.DataFrame(linked, columns=["a", "b"])


def links_by_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links of every document outside its bucket's largest component to other components of the bucket.

    ``members`` holds ``band, node, component, largest, n_shingles``.  Documents of
    buckets with the same largest component are dealt into common blocks, so
    each travels to a few blocks and not to every member."""
    roots = members.groupBy("node").agg(F.min("largest").alias("root"), F.first("component").alias("component"),
                                        F.first("n_shingles").alias("n_shingles"))
    sizes = roots.groupBy("root").agg(F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES))
                                      .cast("int").alias("parts"))
    blocks = staged(roots.join(sizes, "root").select("node", "component", "root", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int").alias("part")),
                    "blocks")
    in_band = members.select("band", "node").join(blocks.select("node", "root", "part"), "node").select("band", "root", "part").distinct()
    asking = (members.filter("component <> largest").select("band", "node", "component").join(in_band, "band")
              .select("root", "part", "node", "component").distinct())
    sides = [df.select("root", "part", F.lit(asks).alias("asks"), "node", "component").join(texts.select(F.col("doc_id").alias("node"), "text"), "node")
             .select("root", "part", "asks", "node", "component", "text")
             for asks, df in enumerate((blocks.join(asking.select("root", "part").distinct(), ["root", "part"], "left_semi"), asking))]
    return (sides[0].union(sides[1]).repartition("root", "part").sortWithinPartitions("root", "part", "asks")
            .mapInPandas(_search_blocks, "a bigint, b bigint"))


def _candidates(left: DataFrame, right: DataFrame, rule: Column) -> DataFrame:
    """Distinct pairs of two tables of ``(band, node, component, low_bits)`` that may reach the threshold."""
    a = left.select("band", F.col("node").alias("a"), F.col("component").alias("of_a"), F.col("low_bits").alias("bits_a"))
    b = right.select("band", F.col("node").alias("b"), F.col("component").alias("of_b"), F.col("low_bits").alias("bits_b"))
    return (a.join(b, "band").filter(rule).filter(estimate("bits_a", "bits_b") >= LEAST_ESTIMATE)
            .select("a", "b").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Documents are linked when their sets share at least 75 % of their union;
    ``component_id`` is the smallest id reachable by links, and its row is kept.
    Texts without words are linked with nothing.  Rows with a null id are kept
    unlinked, with a null component.  Of rows that repeat an id, all get the
    component of that id."""
    nameless = (docs.filter("doc_id IS NULL").select(F.lit(0).cast("bigint").alias("doc_id"), "text").mapInPandas(_signatures, _SIGNATURE)
                .select(F.lit(None).cast("bigint").alias("doc_id"), "n_shingles", F.lit(None).cast("bigint").alias("component_id"),
                        F.lit(True).alias("kept")))
    docs = docs.filter("doc_id IS NOT NULL").select("doc_id", "text")
    signed = staged(docs.mapInPandas(_signatures, _SIGNATURE), "signatures")
    alike = signed.filter("n_shingles > 0").groupBy("set_hash").agg(
        F.min("doc_id").alias("node"), F.min_by("low_bits", "doc_id").alias("low_bits"), F.min_by("bands", "doc_id").alias("bands"),
        F.first("n_shingles").alias("n_shingles"))
    alike = staged(alike, "sets")
    banded = alike.select("node", "low_bits", F.posexplode("bands").alias("at", "key")).select(
        F.xxhash64("at", "key").alias("band"), "node")
    leaders = banded.groupBy("band").agg(F.min("node").alias("leader"), F.count(F.lit(1)).alias("members")).filter("members > 1")
    shared = staged(banded.join(leaders, "band").select("band", "node", "leader"), "shared-bands")
    signs = alike.select("node", "low_bits", "n_shingles")
    texts = staged(docs.join(shared.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi")
                   .dropDuplicates(["doc_id"]), "texts")
    own_leaders = F.slice(F.array_sort(F.collect_set("leader")), 1, LEADERS)
    first = (shared.filter("node <> leader").groupBy("node").agg(own_leaders.alias("leaders"))
             .select(F.explode("leaders").alias("a"), F.col("node").alias("b"))
             .join(signs.select(F.col("node").alias("a"), F.col("low_bits").alias("bits_a")), "a")
             .join(signs.select(F.col("node").alias("b"), F.col("low_bits").alias("bits_b")), "b")
             .filter(estimate("bits_a", "bits_b") >= LEAST_ESTIMATE).select("a", "b"))
    placed = staged(components(confirmed(first, texts)), "components")
    for turn in range(TURNS + 1):
        members = shared.join(placed, "node", "left").withColumn("component", F.coalesce("component", "node"))
        sizes = members.groupBy("band", "component").agg(F.count(F.lit(1)).alias("n"))
        largest = (sizes.groupBy("band").agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("members"))
                   .filter("kinds > 1").drop("kinds"))
        open_members = staged(members.join(largest, "band").join(signs, "node").select(
            "band", "node", "component", "largest", "members", "low_bits", "n_shingles"), "open-bands")
        large = open_members.filter(F.col("members") > SMALL_BUCKET)
        if turn == TURNS:
            open_members = against = open_members.filter(F.col("members") <= SMALL_BUCKET)
        else:
            one = F.min_by(F.struct("node", "component", "low_bits"), F.xxhash64("node", F.lit(turn)))
            against = open_members.filter("component = largest").groupBy("band").agg(one.alias("one")).select("band", "one.*")
        rest = _candidates(open_members.filter("component <> largest"), against, F.expr("of_a <> of_b"))
        rest = staged(rest.select(F.greatest("a", "b").alias("b"), F.least("a", "b").alias("a")).distinct(), "pairs")
        found = confirmed(rest, texts)
        links = staged(found.union(links_by_blocks(large, texts)) if turn == TURNS else found, "links")
        if not links.isEmpty():
            known = placed.select(F.col("node").alias("a"), F.col("component").alias("b"))
            placed = staged(components(known.union(links)), "components")
    of_set = alike.select("set_hash", "node").join(placed, "node", "left").select(
        "set_hash", F.coalesce("component", "node").alias("component"))
    return (signed.select("doc_id", "n_shingles", "set_hash").join(of_set, "set_hash", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")).union(nameless))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, all columns unchanged; rows without an id stay.

    Different texts under one id are judged apart: the first keeps the id, the
    others get one of their own, above all usual ids, until the rows are chosen."""
    digest = F.xxhash64(text_or_empty())
    shared = (docs.filter("doc_id IS NOT NULL").groupBy(F.col("doc_id").alias("_shared_id"))
              .agg(F.min(digest).alias("_first"), F.max(digest).alias("_last")).filter("_first <> _last").drop("_last"))
    own = F.xxhash64("doc_id", text_or_empty()).bitwiseAND(F.lit(2 ** 62 - 1)).bitwiseOR(F.lit(2 ** 62))
    keyed = docs.join(shared, F.col("doc_id") == F.col("_shared_id"), "left").withColumn(
        "_row_id", F.when(digest != F.col("_first"), own).otherwise(F.col("doc_id"))).drop("_shared_id", "_first")
    dropped = near_duplicates(keyed.select(F.col("_row_id").alias("doc_id"), "text")).filter("NOT kept").select(F.col("doc_id").alias("_row_id")).distinct()
    return keyed.join(dropped, "_row_id", "left_anti").select(*docs.columns)


def near_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate texts in the whole ``documents`` table."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
