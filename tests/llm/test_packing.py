import os
import zlib
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelspark.llm.packing import WordIds, best_fit, fewest_sequences, pack, pack_documents, tokenizer_file

TEXTS = [None, "", " ", "a  b", "It's  5 o'clock\n\n now", " lead", "trail ", "tab\t x", "x <|endoftext|> y", "é ü 12,5 \n",
         "word " * 3_000, "q" * 4_000, "a \n b", "one\n two", "\n\n x", "  y"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_word_ids_equal_whole_text_ids(tokenizer, data_root):
    import pyarrow.parquet as pq
    texts = pq.read_table(str(data_root / "sf0.001" / "documents.parquet"), columns=["text"])["text"].to_pylist()
    words = WordIds(tokenizer_file())
    for text in [t for t in TEXTS + texts if t is not None]:
        assert np.frombuffer(words.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_pieces_round_trip_and_sequences_are_gapless(spark, tokenizer):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, length int")
    rows = pack_documents(docs, tokenizer_file()).collect()
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        at = 0
        for n, r in enumerate(sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)):
            assert (r.piece, r.start) == (n, at) and 1 <= r.length <= 1024 and (n == 0 or r.length == 1024)
            assert r.ids_crc32 == zlib.crc32(np.array(ids[at:at + r.length], "<u4").tobytes())
            at += r.length
        assert at == len(ids)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 1024
    assert len(sequences) == fewest_sequences(np.array([r.length for r in rows]))


def test_many_partitions_exchange_until_nothing_is_gained(spark):
    rng = np.random.default_rng(3)
    lengths = rng.integers(200, 700, 2_000)
    pieces = spark.createDataFrame([(i, 0, 0, int(n), 0) for i, n in enumerate(lengths)],
                                   "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")
    rows = pack(pieces, partition_pieces=50).collect()
    assert sorted((r.doc_id, r.length) for r in rows) == list(enumerate(lengths))
    filled = {}
    for r in rows:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert all(sum(n for _, n in parts) <= 1024 and sorted(at for at, _ in parts)[0] == 0 for parts in filled.values())
    parts = np.array_split(lengths, 40)
    apart, together = sum(best_fit(p)[0].max() + 1 for p in parts), best_fit(lengths)[0].max() + 1
    assert len(filled) < apart and len(filled) < 1.05 * together


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id bigint, text string"), tokenizer_file()).count() == 0


def test_bound_never_exceeds_the_optimum():
    def optimum(lengths, capacity):
        return min(len(set(c)) for c in product(range(len(lengths)), repeat=len(lengths))
                   if all(sum(x for x, b in zip(lengths, c) if b == k) <= capacity for k in set(c)))

    rng = np.random.default_rng(1)
    for _ in range(40):
        lengths = rng.integers(1, 11, 5)
        best = optimum(lengths.tolist(), 10)
        assert fewest_sequences(lengths, 10) <= best <= best_fit(lengths, 10)[0].max() + 1
