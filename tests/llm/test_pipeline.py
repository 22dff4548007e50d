import re

import corpus_pipeline
from panelspark.llm.secrets import KINDS
from panelspark.llm.stages import staged


def test_stages_keep_columns_and_work_on_what_is_left(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    before = docs.count()
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folder).toPandas(), docs.schema)
        assert docs.columns == columns, name
        assert 0 < docs.count() <= before, name
        before = docs.count()
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == before


def test_texts_stay_but_for_their_secrets(spark, data_root):
    """What the stages after the toxicity filter keep is the text as it came, with credentials masked and nothing else."""
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    # made-up rows: nulls, an empty text, a copy, and names that only look like keys
    odd = [(90_001, None), (90_002, ""), (90_003, "test_reads_all_rows_of_table_2 550e8400-e29b-41d4-a716-446655440000"),
           (90_004, "password = hunter22 is gone"), (90_005, "password = hunter22 is  gone"), (None, "a row without an id")]
    extra = spark.createDataFrame(odd, "doc_id bigint, text string").selectExpr("*", "'en' AS lang", "'x' AS source", "0L AS n_chars")
    before = docs.union(extra.select(*[extra[c].cast(t).alias(c) for c, t in docs.dtypes]))
    texts = {r.doc_id: r.text for r in before.collect()}
    docs = before
    for name, stage in corpus_pipeline.STAGES[1:-1]:
        docs = staged(stage(spark, docs, folder), name)
    kept = {r.doc_id: r.text for r in docs.collect()}
    patterns = "|".join(f"(?:{pattern})" for _, pattern, _, _ in KINDS)
    for doc_id, text in kept.items():
        pieces = (text or "").split("[SECRET]")
        original = texts[doc_id] or ""
        assert re.fullmatch(".+?".join(map(re.escape, pieces)), original, re.S), doc_id
        if len(pieces) > 1:
            assert re.search(patterns, original), doc_id
    assert kept[90_003] == odd[2][1] and kept[90_004] == "[SECRET] is gone" and 90_005 not in kept
    assert kept[None] == "a row without an id" and len({90_001, 90_002} & set(kept)) == 1


def test_empty_documents(spark, data_root):
    folder = str(data_root / "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0, name
