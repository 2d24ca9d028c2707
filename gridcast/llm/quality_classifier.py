"""Document quality from random-indexing word vectors and a small network.

Every token has a fixed sparse random index vector.  A token's word vector
is the sum of the index vectors of its neighbours over the whole corpus.
A document is the mean and the spread of its tokens' word vectors, scored
by a two-layer network whose probabilities are calibrated by a temperature.

A word gives two tokens: its hashed spelling and its form (the kinds of its
first and last characters and its length), so new words still say something.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.features import Adam, sigmoid, word_buckets
from gridcast.llm.text import annotate, bounded_sample, spaced_words, summarize

#: Labelled documents used for training and calibration.
TRAINING_ROWS = 6000
SPELLING_BITS = 12
FORMS = 4096
TOKENS = (1 << SPELLING_BITS) + FORMS
WIDTH = 32
HIDDEN = 32
GOOD_AT = 0.7

#: Kind of a byte: lower, upper, digit, part of a non-ASCII letter, stop, or other sign.
_KIND = np.array([0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b > 127
                  else 4 if chr(b) in ".,;:?'\"-()" else 5 for b in range(256)], np.int32)


def tokens(text: str | None) -> np.ndarray:
    """Spelling and form of each word in turn."""
    words = spaced_words(text)
    data = np.frombuffer(b"".join(words), np.uint8)
    size = np.fromiter(map(len, words), np.int64, len(words))
    end = np.cumsum(size)
    kind = _KIND[data]
    out = np.empty(2 * len(words), np.int32)
    out[::2] = word_buckets(words, SPELLING_BITS)
    if len(words):
        second = np.maximum(end - 2, end - size)
        form = ((kind[end - size] * 6 + kind[second]) * 6 + kind[end - 1]) * 16 + np.minimum(size, 15)
        out[1::2] = (1 << SPELLING_BITS) + form
    return out


def index_places(width: int = WIDTH) -> tuple[np.ndarray, np.ndarray]:
    """For each token, the two places of its index vector that hold +1 and -1."""
    random = np.random.default_rng(11)
    plus = random.integers(0, width, TOKENS)
    return plus, (plus + random.integers(1, width, TOKENS)) % width


def word_vectors(docs: DataFrame, reach: int = 2) -> np.ndarray:
    """Unit word vectors, from the neighbours of every token in all documents."""
    plus, minus = index_places()

    def count(lists: Iterator[list]) -> Iterator[dict]:
        total = np.zeros(TOKENS * WIDTH)
        for texts in lists:
            for text in texts:
                row = tokens(text)
                for apart in range(1, min(reach, len(row) - 1) + 1):
                    for one, other in ((row[apart:], row[:-apart]), (row[:-apart], row[apart:])):
                        at = one.astype(np.int64) * WIDTH
                        np.add.at(total, at + plus[other], 1.0)
                        np.add.at(total, at + minus[other], -1.0)
        total = total.reshape(TOKENS, WIDTH)
        used = np.flatnonzero(np.abs(total).sum(axis=1))
        yield {"token": used, "vector": list(total[used])}

    parts = summarize(docs, "token int, vector array<double>", count)
    sums = parts.groupBy("token").agg(F.array(*[F.sum(F.col("vector")[i]) for i in range(WIDTH)]).alias("vector"))
    vectors = np.zeros((TOKENS, WIDTH), np.float32)
    for row in sums.collect():
        vectors[row.token] = row.vector
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def pool(text: str | None, vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of the word vectors, spellings and forms apart."""
    row = tokens(text)
    if not len(row):
        return np.zeros(4 * WIDTH)
    parts = [vectors[row[::2]], vectors[row[1::2]]]
    return np.concatenate([p.mean(axis=0) for p in parts] + [p.std(axis=0) for p in parts]).astype(np.float64)


class QualityNetwork:
    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.center, self.scale = np.zeros(4 * WIDTH), np.ones(4 * WIDTH)
        self.layers: list[np.ndarray] = []
        self.temperature = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        if not self.layers:
            return np.zeros(len(pooled))
        first, bias, second, offset = self.layers
        return np.tanh((pooled - self.center) / self.scale @ first + bias) @ second + offset[0]

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(pooled) / self.temperature)


def train_quality(docs: DataFrame, labels: DataFrame, vectors: np.ndarray, training_rows: int = TRAINING_ROWS,
                  epochs: int = 60, seed: int = 5) -> QualityNetwork:
    """Fit on a bounded sample of the labelled rows of ``labels``.

    Without labelled rows of both kinds every score is 0.5.
    """
    chosen = bounded_sample(labels.where("quality is not null and doc_id is not null")
                            .select("doc_id", "quality").distinct(), ["doc_id"], training_rows)
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = annotate(joined, "pooled array<double>, label int",
                    lambda texts, quality: {"pooled": [pool(t, vectors) for t in texts], "label": quality},
                    ["doc_id"], extra=("quality",)).limit(training_rows)
    rows = sorted((r.label, r.pooled) for r in rows.collect())
    network = QualityNetwork(vectors)
    if len({label for label, _ in rows}) < 2:
        return network
    random = np.random.default_rng(seed)
    random.shuffle(rows)
    label, pooled = np.array([r[0] for r in rows], float), np.array([r[1] for r in rows])
    apart = len(rows) // 5
    network.center, network.scale = pooled[apart:].mean(axis=0), pooled[apart:].std(axis=0) + 1e-3
    network.layers = [random.normal(0, (4 * WIDTH) ** -0.5, (4 * WIDTH, HIDDEN)), np.zeros(HIDDEN),
                      random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    first, bias, second, offset = network.layers
    steps = Adam(network.layers, 0.003)
    x = (pooled - network.center) / network.scale
    for _ in range(epochs):
        order = apart + random.permutation(len(rows) - apart)
        for at in range(0, len(order), 64):
            part = x[order[at:at + 64]]
            hidden = np.tanh(part @ first + bias)
            error = (sigmoid(hidden @ second + offset[0]) - label[order[at:at + 64]]) / len(part)
            back = np.outer(error, second) * (1 - hidden ** 2)
            steps.update([part.T @ back + 1e-3 * first, back.sum(axis=0), hidden.T @ error + 1e-3 * second,
                          np.array([error.sum()])])
    if apart:
        logits = network.logits(pooled[:apart])

        def loss(temperature: float) -> float:
            p = np.clip(sigmoid(logits / temperature), 1e-9, 1 - 1e-9)
            return -np.where(label[:apart] == 1, np.log(p), np.log(1 - p)).mean()

        network.temperature = float(min(np.geomspace(0.2, 10, 60), key=loss))
    return network


def score_quality(docs: DataFrame, network: QualityNetwork, keep: list[str] | None = None,
                  good_at: float = GOOD_AT) -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` of every document; null and empty texts get a score too."""

    def work(texts: list) -> dict:
        scores = network.scores(np.stack([pool(text, network.vectors) for text in texts]))
        return defaultdict(list, score=scores, predicted=(scores >= good_at).astype(np.int32))

    return annotate(docs, "score double, predicted int", work, keep)
