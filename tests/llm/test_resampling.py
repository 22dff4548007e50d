import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pyarrow as pa

from panelspark.llm.resampling import resample, slices, word_runs


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), [" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute(docs, target):
    bucket = lambda f: crc32(f.encode()) % 10000
    s, t = Counter(), Counter()
    for _, text in docs:
        s.update(map(bucket, features(text)[1]))
    for text in target:
        t.update(map(bucket, features(text)[1]))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    rows = []
    for i, text in docs:
        words, found = features(text)
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain(bucket(f)) for f in found)
        rows.append((i, words, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: n for n, r in enumerate(able[:5 * len(able) // 100], 1)}
    return sorted(((i, n, w, score, rank.get(i)) for i, _, n, w, score in rows), key=str)


def test_equals_brute_force(spark):
    rng = random.Random(4)
    words = ["Ab", "the", "cat", "ÅRE", "12", "x_y", "日本", "é", "to", "0"] + [f"w{i}" for i in range(200)]
    text = lambda n: rng.choice(["", " ", "--"]) + "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "\x7f", "'"]) for _ in range(n))
    docs = [(i, text(rng.randrange(60))) for i in range(400)]
    docs += [(500, None), (501, ""), (502, "..."), (503, "one"), (504, "A b"), (505, "word " * 5000), (None, "no id"), (506, docs[3][1])]
    target = [text(30) for _ in range(40)] + [None, "the cat"]
    df = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id bigint, text string, rank int, n_words int").repartition(3)
    got = resample(df, spark.createDataFrame([(t,) for t in target], "text string"))
    assert got.dtypes == [(c, "bigint") for c in ("doc_id", "n_features", "weight", "score", "rank")]
    assert sorted(map(tuple, got.collect()), key=str) == brute(docs, target)


def test_runs_stay_within_a_text():
    n_words, runs = word_runs(pa.array(["a b", None, "", "c", "a b c"]))
    assert n_words.tolist() == [2, 0, 0, 1, 3]
    assert [len(run) for _, run, _ in runs] == [6, 3, 1]
    assert word_runs(pa.array([None], pa.string()))[0].tolist() == [0]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert resample(docs, docs).count() == 0
    one = spark.createDataFrame([(1, "a " * 30)], "doc_id bigint, text string")
    assert [r["rank"] for r in resample(one, docs).collect()] == [None]  # five percent of one document is none


def test_parts_of_a_batch_give_the_same_runs():
    texts = pa.array(["é ø " * i + "x" for i in range(40)] + [None, "", "ñ" * 500, "one two"])
    parts = list(slices(texts, 300))
    assert len(parts) > 10 and sum(map(len, parts)) == len(texts) and max(map(len, parts)) > 1
    spelt = lambda part: [sorted(buckets[run].tolist()) for buckets, run, _ in word_runs(part)[1]]
    assert [sorted(sum(runs, [])) for runs in zip(*map(spelt, parts))] == spelt(texts)
    assert [n for part in parts for n in word_runs(part)[0].tolist()] == word_runs(texts)[0].tolist()
