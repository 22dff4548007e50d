import pyarrow.parquet as pq
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from panelspark.llm.subword_transducer import Transducer, encode_documents, model_file

TEXTS = ["", " ", "  a\tb\n c  ", "ﬁ ① é é", "a▁b ▁", "aaaaaaaaaaa", "</s> <0x41>", "😀😀 x", "x" * 3_000, " " * 40 + "y", "\x00\x01", "tokenization's unbelievable"]


@pytest.fixture(scope="module")
def texts(data_root):
    return TEXTS + pq.read_table(str(data_root / "sf0.001" / "documents.parquet"), columns=["text"])["text"].to_pylist()


def test_merge_model_equals_the_library(texts):
    machine, library = Transducer(model_file()), sentencepiece.SentencePieceProcessor(model_proto=model_file())
    for text in texts:
        ids = machine.encode(text)
        assert ids.tolist() == library.encode(text), text[:80]
        assert machine.decode(ids) == text.replace("▁", " ")


def unigram_model(pieces, with_bytes, rules=None, tidy=False):
    spec = sentencepiece_model_pb2.ModelProto()
    spec.trainer_spec.model_type = 1
    spec.trainer_spec.byte_fallback = with_bytes
    if rules:
        spec.normalizer_spec.ParseFromString(sentencepiece.SentencePieceNormalizer(rule_name=rules).serialized_normalizer_spec())
    spec.normalizer_spec.add_dummy_prefix = spec.normalizer_spec.remove_extra_whitespaces = tidy
    spec.pieces.add(piece="<unk>", score=0, type=2)
    for piece, score in pieces.items():
        spec.pieces.add(piece=piece, score=score, type=1)
    for byte in range(256 if with_bytes else 0):
        spec.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=6)
    return spec.SerializeToString()


@pytest.mark.parametrize("with_bytes", [True, False])
def test_unigram_weights_pick_the_likeliest_pieces(with_bytes):
    model = unigram_model({"▁": -2.0, "a": -1.0, "b": -1.1, "ab": -1.5, "abb": -3.1, "bb": -2.5, "▁a": -2.2}, with_bytes)
    machine, library = Transducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    assert machine.shortest_path("abb") == ["ab", "b"]
    for text in ["abb", "bbq", "abba ab  b", "qqab é aq", "abb" * 300]:
        assert machine.encode(text).tolist() == library.encode(text), text[:80]


def test_unknown_characters_cost_what_the_library_charges():
    model = unigram_model({"qa": -20.0, "a": -20.0, "b": -20.0, "c": -20.0, "abc": -1.0}, False)
    machine, library = Transducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in ["qabc", "qab", "zz qq", "a zz qq b"]:
        assert machine.encode(text).tolist() == library.encode(text), text
    assert machine.encode("qabc").tolist() == [0, 5]


@pytest.mark.parametrize("tidy", [True, False])
@pytest.mark.parametrize("rules", ["nmt_nfkc", "nmt_nfkc_cf", "nfkc"])
def test_compiled_normaliser_equals_the_library(texts, rules, tidy):
    letters = {c: -4.0 - i / 50 for i, c in enumerate("▁etaoinshrdlucmfwypvbgkqjxzåøæéßﬁ1234567890.,")}
    common = {"▁the": -2.5, "er": -3.0, "▁de": -3.1, "en": -3.2, "ing": -3.3, "é": -3.9, "fi": -5.0, "▁a": -3.4}
    model = unigram_model(letters | common, True, rules, tidy)
    machine, library = Transducer(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    odd = ["e\u0301te\u0301", "\u0301", "a\u0323\u0302b", "ﬃ ① ㍿", "\x01", "\x01 a\u200b\u3000 b\u00ad", "각 \u1100\u1161\u11a8", "ＡＢＣ　ｄ", "a\r\n\tb  "]
    for text in odd + texts:
        ids = machine.encode(text)
        assert ids.tolist() == library.encode(text), text[:80]
        assert machine.decode(ids) == library.decode(ids.tolist()), text[:80]


def test_rows(spark, texts):
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(None, "a", 1), (1, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, ids int")
    got = encode_documents(docs, model_file()).collect()
    assert len(got) == len(rows)
    assert all(r.decoded == texts[r.doc_id].replace("▁", " ") for r in got if r.doc_id not in (None, 1))
    assert encode_documents(docs.limit(0), model_file()).count() == 0
