import random
from zlib import crc32

import numpy as np
import pytest

from panelspark.llm.toxicity import THRESHOLD, WordScores, toxicity_scores, train, without_toxic


@pytest.fixture(scope="module")
def tables(spark):
    # the insult and its misspellings are made up for the test
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("aeiou", k=2)) + "".join(rng.choices("mnprst", k=3))
    rows, labels = [], []
    for i in range(900):
        words = [word() for _ in range(rng.randint(5, 200))]
        toxic = int(i % 3 == 0)
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["blorghead", "blorgheads", "blorrghead", "xblorghead"])
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, toxic))
    rows += [(1000, None, 0.0), (1001, "", 0.0), (None, "tos", 0.0), (1003, "aimns " * 30_000, 0.0), (1003, "aimns", 0.0),
             (1004, "aimns oumns you blorghaed", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double")
    return docs, spark.createDataFrame(labels + [(None, 1), (1001, None)], "doc_id bigint, toxic int")


def test_held_out_accuracy_and_odd_rows(tables):
    docs, labels = tables
    got = toxicity_scores(docs, labels).collect()
    assert len(got) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got)
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % 3 == 1) for r in got if r.doc_id is not None)
    tested = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 900]
    assert np.mean([r.predicted == (r.doc_id % 3 == 0) for r in tested]) > 0.97
    by_id = {r.doc_id: r for r in got}
    assert by_id[1004].predicted == 1 and by_id[1001].predicted == 0 and by_id[1000].score == by_id[1001].score


def test_filter_keeps_columns(tables):
    docs, labels = tables
    kept = without_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert 550 < kept.filter("doc_id % 3 <> 0 AND doc_id < 900").count() <= 600


def test_without_examples_nothing_is_toxic(tables):
    docs, labels = tables
    assert without_toxic(docs.limit(5), labels.limit(0)).count() == 5
    assert toxicity_scores(docs.limit(0), labels).count() == 0


def test_few_examples_are_enough_to_reject_and_one_is_not():
    # the insult is made up for the test
    rng = random.Random(3)
    clean = [" ".join("".join(rng.choices("aeioumnprst", k=5)) for _ in range(40)) for _ in range(200)]
    labels = np.array([i % 10 == 0 for i in range(200)]).astype(int)
    texts = [text + " blorghead" if toxic else text for text, toxic in zip(clean, labels)]
    model = train(texts[:150], labels[:150])
    flagged = model.probability(model.worst_passages(texts[150:], WordScores(model.weights))) >= THRESHOLD
    assert flagged.tolist() == labels[150:].astype(bool).tolist()
    one = train(texts[:10], labels[:10])
    assert one.probability(one.worst_passages(["blorghead", None, ""], WordScores(one.weights))).max() < THRESHOLD
