"""Quality rules for documents: fixed text counts and a trained model.

The counts drop texts that are too short or repeat themselves.  The rest
is judged by a logistic regression over hashed word and character n-grams,
trained on labelled rows, calibrated on labelled rows kept out of training,
and compared with a fixed threshold.
"""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.features import Adam, calibrate, gram_buckets, sigmoid, word_buckets
from gridcast.llm.text import annotate, bounded_sample, hashes, spaced_words, window_hashes

#: Labelled documents used for training and calibration.
TRAINING_ROWS = 4000
BITS = 15
FEWEST_WORDS = 10
MOST_REPEATED_PERCENT = 20
#: A text is kept when its probability of good quality is at least this.
KEEP_AT = 0.5

_SYMBOLS = re.compile(r"[#*$%&|<>]")


class RuleModel:
    """Weights of character and word buckets; each kind is averaged per text."""

    def __init__(self):
        self.weights = np.zeros(2 << BITS, np.float32)
        self.bias = np.zeros(1)
        self.slope, self.offset = 1.0, 0.0

    def logit(self, text: str, words: list[bytes]) -> float:
        grams = gram_buckets(text, 3, BITS)
        total = float(self.bias[0])
        if len(grams):
            total += float(self.weights[grams].mean(dtype=np.float64))
        if words:
            total += float(self.weights[word_buckets(words, BITS) + (1 << BITS)].mean(dtype=np.float64))
        return total

    def probability(self, text: str, words: list[bytes]) -> float:
        return float(sigmoid(self.slope * self.logit(text, words) + self.offset))


def sparse_row(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct buckets of a text and their shares among its n-grams."""
    words = spaced_words(text)
    grams, spoken = gram_buckets(text or "", 3, BITS), word_buckets(words, BITS) + (1 << BITS)
    index, n = np.unique(np.concatenate([grams, spoken]), return_counts=True)
    return index, n / np.where(index < 1 << BITS, max(len(grams), 1), max(len(words), 1))


def train_rules(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> RuleModel:
    """Fit on a bounded sample of the rows whose ``quality`` is labelled.

    Without labelled rows of both kinds the model says 0.5 for any text.
    """
    chosen = bounded_sample(labels.where("quality is not null and doc_id is not null")
                            .select("doc_id", "quality").distinct(), ["doc_id"], training_rows)
    joined = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def features(texts: list, quality: list) -> dict:
        rows = [sparse_row(text) for text in texts]
        return {"index": [r[0] for r in rows], "share": [r[1] for r in rows], "label": quality}

    rows = annotate(joined, "index array<int>, share array<double>, label int", features, ["doc_id"],
                    extra=("quality",)).limit(training_rows).toArrow().combine_chunks()
    model = RuleModel()
    label = np.asarray(rows["label"], dtype=np.float64) if len(rows) else np.empty(0)
    if len(set(label.tolist())) < 2:
        return model
    index, share = rows["index"].combine_chunks(), rows["share"].combine_chunks()
    ends = np.asarray(index.offsets)
    row_of = np.repeat(np.arange(len(label)), np.diff(ends))
    index, share = np.asarray(index.values), np.asarray(share.values)
    # One row in four calibrates; the order follows the rows' own content.
    apart = np.argsort(np.argsort(share[ends[:-1].clip(max=len(share) - 1)], kind="stable")) % 4 == 0
    weight = np.where(apart, 0, 0.5 / np.where(label == 1, max(label[~apart].sum(), 1),
                                               max((1 - label)[~apart].sum(), 1)))
    steps = Adam([model.weights, model.bias], 0.5)
    for _ in range(120):
        logits = np.bincount(row_of, model.weights[index] * share, len(label)) + model.bias[0]
        error = (sigmoid(logits) - label) * weight
        steps.update([np.bincount(index, error[row_of] * share, len(model.weights)) + 1e-7 * model.weights,
                      np.array([error.sum()])])
    logits = np.bincount(row_of, model.weights[index] * share, len(label)) + model.bias[0]
    model.slope, model.offset = calibrate(logits[apart], label[apart])
    return model


def repeated_words(words: list[bytes], size: int = 5) -> int:
    """Words inside windows of ``size`` words that the text holds more than once."""
    windows = window_hashes(hashes(words, len(words)), size)
    if not len(windows):
        return 0
    _, which, n = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(n[which] > 1)
    if not len(starts):
        return 0
    return int(np.minimum(np.diff(starts, append=starts[-1] + size), size).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.encode().split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def apply_quality_rules(docs: DataFrame, model: RuleModel, keep: list[str] | None = None,
                        keep_at: float = KEEP_AT) -> DataFrame:
    """Counts, ``base_failed``, ``score`` and ``kept`` of every document.

    Null and empty texts have no words, fail the base rule and are not kept.
    """

    def work(texts: list) -> dict:
        out = defaultdict(list)
        for text in texts:
            text = text or ""
            words = spaced_words(text)
            repeated = repeated_words(words)
            failed = len(words) < FEWEST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
            score = model.probability(text, words)
            out["n_words"].append(len(words))
            out["word_chars"].append(len(b"".join(words).decode()))
            out["n_symbols"].append(len(_SYMBOLS.findall(text)))
            out["n_dup_lines"].append(repeated_lines(text))
            out["n_repeat_words"].append(repeated)
            out["base_failed"].append(failed)
            out["kept"].append(not failed and score >= keep_at)
            out["score"].append(score)
        return out

    return annotate(docs, "n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                          "n_repeat_words long, base_failed boolean, kept boolean, score double", work, keep)
