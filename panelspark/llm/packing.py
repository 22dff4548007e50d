"""Packing tokenised documents into training sequences of fixed length.

Documents over one sequence are cut into pieces.  Pieces are dealt to
partitions, and each partition fills sequences by best-fit decreasing.  Lower
bounds from dual feasible functions certify how few sequences the partition's
pieces need at least.  Partitions that meet their bound are finished.  The
others exchange the pieces of their unfilled sequences and pack those again,
until the bound is met or an exchange brings nothing.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from panelspark.llm.stages import staged
from panelspark.sources.tables import read_table

CAPACITY = 1024
END_OF_DOCUMENT = 2
PARTITION_PIECES = 20_000
CACHED_WORDS = 250_000
_PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
_PLACED = _PIECES + ", sequence_id bigint, offset bigint, gap int"


class WordIds(dict):
    """Ids of a word with the space before it, as little-endian 32-bit bytes.

    The byte-level vocabulary never joins characters across a single space, so
    ids of words concatenate to the ids of the text.  Texts in which this does
    not hold (runs of white space, special tokens) go to the tokenizer whole."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        import tiktoken
        from tokenizers import Tokenizer
        self.whole = Tokenizer.from_str(tokenizer_json)
        self.special = [t.content for t in self.whole.get_added_tokens_decoder().values()]
        vocabulary = self.whole.get_vocab(with_added_tokens=False)
        shown = _byte_characters()
        ranks = {bytes(shown[c] for c in token): i for token, i in vocabulary.items() if all(c in shown for c in token)}
        self.fast = tiktoken.Encoding("words", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.fast.encode_ordinary(word), "<u4").tobytes()
        if len(self) < CACHED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if "  " in text or any(t in text for t in self.special):
            return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        first, *others = text.split(" ")
        return self[first] + b"".join([self[" " + w] for w in others]) if others else self[first]


# how the byte-level vocabulary splits text before merging
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_characters() -> dict[str, int]:
    """Characters by which byte-level vocabularies show bytes: printable ones themselves, the others from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def tokenised_pieces(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` for every piece; a null text has only the end token."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = WordIds(tokenizer_json), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = words.encode(text or "") + end
                total, at, piece = len(ids) // 4, 0, 0
                size = (total - 1) % CAPACITY + 1
                while at < total:
                    rows.append((doc_id, piece, at, size, zlib.crc32(ids[4 * at:4 * (at + size)])))
                    at, piece, size = at + size, piece + 1, CAPACITY
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInPandas(cut, _PIECES)


def fewest_sequences(lengths: np.ndarray, capacity: int = CAPACITY) -> int:
    """Lower bound on the sequences that ``lengths`` need.

    A dual feasible function maps lengths so that no full sequence's pieces sum
    to more than one; the sum over all pieces is then a bound.  For each ``k``
    the function counts pieces over ``capacity - k`` whole, those under ``k``
    not at all, and the rest by length.  With ``k = 0`` it is the total length.
    The best bound of all ``k`` up to half the capacity is returned."""
    count = np.bincount(lengths, minlength=capacity + 1)
    size = np.arange(capacity + 1)
    above, volume = np.cumsum(count[::-1])[::-1], np.concatenate([[0], np.cumsum(count * size)])
    k = np.arange(capacity // 2 + 1)
    whole = np.concatenate([above, [0]])[capacity - k + 1]
    middle = volume[capacity - k + 1] - volume[k]
    return int((whole + -(-middle // capacity)).max()) if len(lengths) else 0


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece by best-fit decreasing.

    Open sequences are kept by the room they have left, and one integer marks
    which amounts of room occur, so the tightest fit is its lowest set bit."""
    order = np.argsort(-lengths, kind="stable")
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = with_room[room].pop()
            if not with_room[room]:
                rooms &= ~(1 << room)
        else:
            room, at, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = at, capacity - room
        if room > length:
            with_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return sequence, offset


def _packed(pieces: DataFrame, groups: int, exchange: int) -> DataFrame:
    """Pack each of ``groups`` partitions; ``gap`` is 1 for pieces to exchange: those of
    unfilled sequences in partitions with more sequences than their bound."""

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], ignore_index=True)
        lengths = group["length"].to_numpy()
        sequence, offset = best_fit(lengths)
        filled = np.bincount(sequence, weights=lengths)
        certified = len(filled) <= fewest_sequences(lengths)
        out = group.drop(columns="part")
        out["sequence_id"] = sequence + int(group["part"].iloc[0]) * 2 ** 20 + exchange * 2 ** 48
        out["offset"] = offset
        out["gap"] = 0 if certified else (filled[sequence] < CAPACITY).astype(int)
        return out

    part = F.pmod(F.xxhash64("doc_id", "piece", F.lit(exchange)), F.lit(groups))
    return pieces.withColumn("part", part).groupBy("part").applyInPandas(fill, _PLACED)


def pack(pieces: DataFrame, partition_pieces: int = PARTITION_PIECES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every piece is placed exactly once.

    Partitions are sized by the number of pieces, so memory per task is bounded
    at any scale."""
    placed = staged(_packed(pieces, 1 + pieces.count() // partition_pieces, 0), "packed")
    finished = []
    for exchange in count(1):
        waiting = placed.filter("gap = 1")
        before = waiting.agg(F.count(F.lit(1)).alias("pieces"), F.count_distinct("sequence_id").alias("sequences"),
                             F.coalesce(F.sum("length"), F.lit(0)).alias("tokens")).first()
        if before["sequences"] <= -(-before["tokens"] // CAPACITY):
            break
        again = staged(_packed(waiting.select(*pieces.columns), 1 + before["pieces"] // partition_pieces, exchange), "repacked")
        if again.agg(F.count_distinct("sequence_id")).first()[0] >= before["sequences"]:
            break
        finished.append(placed.filter("gap = 0"))
        placed = again
    for part in finished:
        placed = placed.unionByName(part)
    return placed.drop("gap")


def pack_documents(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Tokenise, cut and pack ``docs``; rows that repeat an id are packed as documents of their own."""
    return pack(staged(tokenised_pieces(docs, tokenizer_json), "pieces"))


def tokenizer_file(folder: str | None = None) -> str:
    """Content of the byte-level vocabulary in ``folder``, by default the one ``TOKENIZER_DIR`` names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def packing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_file())
