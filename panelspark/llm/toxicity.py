"""Toxicity scores from subword-bag embeddings and a linear softmax.

A word's vector is the mean of the embeddings of its hashed character n-grams,
a passage's vector is the mean of its words' vectors, and a linear softmax on
top gives the odds of the passage.  Embeddings and softmax are trained jointly
in NumPy.  Misspelt words share most n-grams with the words they imitate, so
they land close to them without having been seen.

A document is as toxic as its worst passage, so one insult in a long text
counts.  In training, a toxic document's label therefore goes to its
highest-scoring passage, after a first pass over all of its passages.

Scores are calibrated on all training rows: each gets its logit from a model
that was trained without it.

Once trained, embedding times softmax weight is one number per n-gram.  Only
this array of ``2**BITS`` floats travels to the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from panelspark.sources.tables import read_table

BITS = 18
DIMENSIONS = 4
PASSAGE_WORDS = 4
THRESHOLD = 0.7
CACHED_WORDS = 300_000
#: Parts of the training rows that are left out in turn for calibration.
FOLDS = 4


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket numbers of all words' 3- to 5-grams, ends marked, and how many each word has."""
    marked = "".join(f"<{w}>" for w in words)
    codes = np.frombuffer(marked.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    word = np.repeat(np.arange(len(words)), sizes)
    found, owners = [], []
    rolled = codes
    for n in (2, 3, 4, 5):
        rolled = (rolled[:-1] * np.uint64(0x9E3779B97F4A7C15)) ^ (codes[n - 1:] + np.uint64(n))
        if n > 2:
            inside = np.flatnonzero(left[:len(rolled)] >= n)
            found.append((rolled[inside] * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(64 - BITS))
            owners.append(word[inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(found)[order].astype(np.int64), np.bincount(owner, minlength=len(words))


class WordScores(dict):
    """Mean n-gram weight per word; keeps a bounded number of words between batches."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def learn(self, texts: list[list[str]]) -> None:
        if len(self) > CACHED_WORDS:
            self.clear()
        new = list(set().union(*texts).difference(self))
        for at in range(0, len(new), 50_000):
            some = new[at:at + 50_000]
            grams, counts = subwords(some)
            sums = np.add.reduceat(self.weights[grams].astype(np.float64), np.cumsum(counts) - counts)
            self.update(zip(some, (sums / counts).tolist()))


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def worst_passages(self, texts: list[str | None], scores: WordScores) -> np.ndarray:
        """Highest passage logit of each text; texts without words get the bias."""
        worst = np.full(len(texts), self.bias)
        for at in range(0, len(texts), 256):
            split = [(t or "").lower().split() for t in texts[at:at + 256]]
            scores.learn(split)
            for i, words in enumerate(split, at):
                if words:
                    each = np.fromiter(map(scores.__getitem__, words), np.float64, len(words))
                    starts = np.arange(0, len(each), PASSAGE_WORDS)
                    sums = np.add.reduceat(each, starts)
                    worst[i] += (sums / np.minimum(len(each) - starts, PASSAGE_WORDS)).max()
        return worst

    def probability(self, logits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logits + self.offset, -30, 30)))


class _Passages:
    """Training passages as flat arrays of n-gram ids, their weights and bounds."""

    def __init__(self, texts: list[str | None]):
        split = [(t or "").lower().split() for t in texts]
        index = {w: i for i, w in enumerate(dict.fromkeys(w for words in split for w in words))}
        self.texts = len(split)
        grams, self.counts = subwords(list(index)) if index else (np.zeros(0, np.int64), np.zeros(0, np.int64))
        # only buckets that occur are trained; the others keep the weight 0
        self.buckets, self.grams = np.unique(grams, return_inverse=True)
        self.first = np.cumsum(self.counts) - self.counts
        self.words = np.array([index[w] for words in split for w in words], np.int64)
        sizes = [min(PASSAGE_WORDS, len(words) - i) for words in split for i in range(0, len(words), PASSAGE_WORDS)]
        self.bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.owner = np.repeat(np.arange(len(split)), [-(-len(words) // PASSAGE_WORDS) for words in split])

    @staticmethod
    def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)

    def logits(self, weights: np.ndarray) -> np.ndarray:
        words = np.add.reduceat(weights[self.grams], self.first) / self.counts
        return np.add.reduceat(words[self.words], self.bounds[:-1]) / np.diff(self.bounds)

    def worst(self, logits: np.ndarray) -> np.ndarray:
        """Highest passage logit of each text; 0 for texts without words."""
        worst = np.full(self.texts, -np.inf)
        np.maximum.at(worst, self.owner, logits)
        return np.where(np.isfinite(worst), worst, 0.0)

    def __len__(self) -> int:
        return len(self.owner)

    def batch(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """n-gram ids of the passages, each one's weight in its passage, and n-grams per passage."""
        sizes = self.bounds[chosen + 1] - self.bounds[chosen]
        words = self.words[self._ranges(self.bounds[chosen], sizes)]
        counts = self.counts[words]
        share = np.repeat((1 / (counts * np.repeat(sizes, sizes))).astype(np.float32), counts)
        return self.grams[self._ranges(self.first[words], counts)], share, np.add.reduceat(counts, np.cumsum(sizes) - sizes)


def _learn(passages: _Passages, label: np.ndarray, used: np.ndarray, seed: int, epochs: int) -> tuple[np.ndarray, float]:
    """Weight of every trained bucket and the bias, from the ``used`` passages with their texts' ``label``."""
    rng = np.random.default_rng(seed)
    buckets = len(passages.buckets)
    embedding = rng.normal(0, 0.01, (buckets, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    squares = np.full((buckets, DIMENSIONS), 1e-6, np.float32)
    softmax_squares = np.full((DIMENSIONS, 2), 1e-6, np.float32)
    for epoch in range(epochs):
        if epoch == 0:
            chosen = np.flatnonzero(used)
        else:
            # a toxic document answers for its worst passage only; clean ones for their worst and some others
            logit = passages.logits(embedding @ (softmax[:, 1] - softmax[:, 0]))
            order = np.lexsort((-logit, passages.owner))
            first = order[np.flatnonzero(np.diff(passages.owner[order], prepend=-1))]
            others = np.flatnonzero((label == 0) & used & (rng.random(len(label)) < 0.15))
            chosen = np.concatenate([first[used[first]], others])
        positives = int(label[chosen].sum())
        weight = max(1.0, min(50.0, (len(chosen) - positives) / max(1, positives) / 4))
        rng.shuffle(chosen)
        batch = min(2_048, max(64, len(chosen) // 150))
        for at in range(0, len(chosen), batch):
            some = chosen[at:at + batch]
            ids, share, sizes = passages.batch(some)
            vectors = np.add.reduceat(embedding[ids] * share[:, None], np.cumsum(sizes) - sizes, axis=0)
            logits = vectors @ softmax + bias
            odds = np.exp(logits - logits.max(axis=1, keepdims=True))
            error = odds / odds.sum(axis=1, keepdims=True)
            error[np.arange(len(some)), label[some]] -= 1
            error *= np.where(label[some] == 1, weight, 1.0)[:, None].astype(np.float32)
            step = vectors.T @ error / len(some)
            softmax_squares += step ** 2
            pull = error @ softmax.T
            for d in range(DIMENSIONS):
                change = np.bincount(ids, weights=np.repeat(pull[:, d], sizes) * share, minlength=buckets).astype(np.float32)
                squares[:, d] += change ** 2
                embedding[:, d] -= 0.3 * change / np.sqrt(squares[:, d])
            softmax -= 0.05 * step / np.sqrt(softmax_squares)
            bias -= 0.05 * error.mean(axis=0)
    return embedding @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0])


def train(texts: list[str | None], labels: np.ndarray, seed: int = 7, epochs: int = 8) -> ToxicityModel:
    """Fit on all texts; calibrate on the logits that each text gets from a model trained without its fold."""
    labels = np.asarray(labels, np.int64)
    passages = _Passages(texts)
    # what can be said without two examples of both classes: nothing is rejected
    if not len(passages) or np.bincount(labels, minlength=2).min() < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 0.0, 0.0, -3.0)
    label = labels[passages.owner]
    fold = np.zeros(len(labels), np.int64)
    for value in (0, 1):
        fold[labels == value] = np.arange((labels == value).sum()) % FOLDS
    unseen = np.zeros(len(labels))
    for k in range(FOLDS):
        weights, bias = _learn(passages, label, (fold != k)[passages.owner], seed + 1 + k, epochs)
        unseen[fold == k] = (passages.worst(passages.logits(weights)) + bias)[fold == k]
    trained, bias = _learn(passages, label, np.ones(len(label), bool), seed, epochs)
    weights = np.zeros(1 << BITS, np.float32)
    weights[passages.buckets] = trained
    return ToxicityModel(weights, bias, *_calibrate(unseen, labels))


def _calibrate(raw: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic fit of the labels on the worst passages' logits, by Newton steps."""
    centre, spread = raw.mean(), raw.std() or 1.0
    x = np.stack([(raw - centre) / spread, np.ones(len(raw))], axis=1)
    fit = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ fit, -30, 30)))
        slope = x.T @ (labels - p) - 0.1 * fit
        fit += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), slope)
    return fit[0] / spread, fit[1] - fit[0] * centre / spread


def held_out(doc_id: str = "doc_id") -> Column:
    """Rows kept from training: the CRC-32 of the id as text leaves 1 when divided by 3."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, per_class: int = 1_500, longest: int = 20_000) -> ToxicityModel:
    """Train on at most about ``per_class`` labelled documents of each class.

    Texts over ``longest`` characters are left out of training, which bounds
    what reaches the driver; held-out rows never take part.  Documents or
    labels with null ids and null labels are ignored."""
    usable = labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "toxic")
    counts = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    share = F.lit(0.0)
    for label, count in counts.items():
        share = F.when(F.col("toxic") == label, F.lit(min(1.0, per_class / count))).otherwise(share)
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # at most about 2 * per_class small rows, so the broadcast is bounded
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
              .filter(F.length(F.coalesce("text", F.lit(""))) <= longest).toPandas().sort_values("doc_id"))
    return train(sample["text"].tolist(), sample["toxic"].to_numpy())


def _scorer(model: ToxicityModel):
    """Column function from text to a score from 0 to 1; null and empty texts score as texts without words."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = WordScores(model.weights)
        for texts in batches:
            yield pd.Series(model.probability(model.worst_passages(texts.tolist(), known)))

    return F.pandas_udf(score, "double")


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs``, repeated and null ids included."""
    score = _scorer(fit(docs, labels))("text")
    return (docs.select("doc_id", held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score under the threshold, all columns unchanged."""
    return docs.filter(_scorer(fit(docs, labels))("text") < THRESHOLD)


def toxicity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; labels train the model."""
    return toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
