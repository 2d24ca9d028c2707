"""Language of a document: averaged subword embeddings and a softmax layer.

A text is the average of the embeddings of its hashed runs of two to four
bytes.  Embeddings and the linear layer are trained together by stochastic
gradient descent.  A temperature and rejection thresholds are then set on
labelled rows that training did not use.

The softmax always prefers some language, whatever the text.  So a text is
also judged by how common its subwords are in the language chosen for it,
and rejected when they are far rarer than in known texts of the language.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from gridcast.llm.features import Adam, gram_buckets, softmax
from gridcast.llm.text import annotate, bounded_sample

#: Labelled documents used for training and calibration.
TRAINING_ROWS = 4000
SIZES = (2, 3, 4)
BITS = 15
WIDTH = 16
UNKNOWN = "und"
#: Subwords drawn of each text of the sample.
DRAWN = 1024
#: Share of the calibration rows below which a text is suspect.
SUSPECT_SHARE = 0.01
#: How many times further than the suspect rows a rejected text is from the middle.
FURTHER = 2.0


def subwords(text: str) -> np.ndarray:
    return np.concatenate([gram_buckets(text.lower(), size, BITS) for size in SIZES])


class LanguageModel:
    """``scores`` holds, for each subword bucket, its part of every language's logit."""

    def __init__(self, languages: list[str]):
        self.languages = languages
        self.scores = np.zeros((1 << BITS, len(languages)), np.float32)
        self.bias = np.zeros(len(languages))
        self.temperature = 1.0
        #: Logarithm of each subword's share in each language, and the least mean of a text that is kept.
        self.common = np.zeros((1 << BITS, len(languages)), np.float32)
        self.least_common = np.full(len(languages), -np.inf)

    def judge(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logits and mean commonness of a text's subwords by language."""
        if not len(grams):
            return self.bias, np.zeros(len(self.languages))
        counts = np.bincount(grams, minlength=1 << BITS).astype(np.float32) / len(grams)
        return counts @ self.scores + self.bias, counts @ self.common


def sample_subwords(docs: DataFrame, training_rows: int) -> list[tuple[str, np.ndarray]]:
    """Language and drawn subwords of a bounded sample of labelled texts, in an order that follows from the texts.

    Tasks draw from whole texts, so the driver gets a fixed size for each.
    """

    def draw(texts: list) -> dict:
        seeds, drawn = [], []
        for text in texts:
            seeds.append(xxhash.xxh3_64_intdigest(text.encode()) >> 1)
            grams = subwords(text) if any(map(str.isalpha, text)) else np.empty(0, np.int32)
            drawn.append(np.random.default_rng(seeds[-1]).choice(grams, DRAWN) if len(grams) else grams)
        return {"seed": seeds, "drawn": drawn}

    rows = bounded_sample(docs.where("lang is not null and text is not null").select("text", "lang"), ["text"], training_rows)
    found = annotate(rows, "seed long, drawn array<int>", draw, ["lang"]).where("size(drawn) > 0").select("document.lang", "seed", "drawn")
    return [(r.lang, np.array(r.drawn)) for r in sorted(found.collect(), key=lambda r: (r.seed, r.lang))]


def train_languages(docs: DataFrame, training_rows: int = TRAINING_ROWS, batch: int = 64, drawn: int = 256,
                    epochs: int = 6, seed: int = 7) -> LanguageModel:
    """Fit on a bounded sample of the rows whose ``lang`` is known.

    Each step draws ``drawn`` subwords of every text in the batch, from its
    whole length.  Without labelled texts the model knows no language.
    """
    rows = sample_subwords(docs, training_rows)
    model = LanguageModel(sorted({lang for lang, _ in rows}))
    if not rows:
        return model
    random = np.random.default_rng(seed)
    random.shuffle(rows)
    label = np.array([model.languages.index(lang) for lang, _ in rows])
    apart = max(1, len(rows) // 5)
    drawn_grams = np.stack([grams for _, grams in rows[apart:] or rows])
    learned = label[apart:] if len(rows) > apart else label
    embedding = random.normal(0, 0.1, (1 << BITS, WIDTH)).astype(np.float32)
    layer = random.normal(0, 0.1, (WIDTH, len(model.languages))).astype(np.float32)
    steps = Adam([layer, model.bias], 0.01)
    for epoch in range(epochs):
        order = random.permutation(len(learned))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            grams = drawn_grams[chosen][:, random.integers(0, DRAWN, drawn)]
            pooled = embedding[grams].mean(axis=1)
            error = softmax(pooled @ layer + model.bias)
            error[np.arange(len(chosen)), learned[chosen]] -= 1
            change = error @ layer.T * (200 / drawn / len(chosen) * (1 - epoch / epochs))
            steps.update([pooled.T @ error / len(chosen), error.mean(axis=0)])
            for column in range(WIDTH):
                embedding[:, column] -= np.bincount(grams.ravel(), np.repeat(change[:, column], drawn), 1 << BITS)
    model.scores = (embedding @ layer).astype(np.float32)
    for number in range(len(model.languages)):
        counts = np.bincount(drawn_grams[learned == number].ravel(), minlength=1 << BITS) + 0.5
        model.common[:, number] = np.log(counts / counts.sum())
    judged = [model.judge(grams) for _, grams in rows[:apart]]
    logits, common = (np.stack(values) for values in zip(*judged, strict=True))
    label = label[:apart]

    def loss(temperature: float) -> float:
        return -np.log(softmax(logits / temperature)[np.arange(apart), label] + 1e-12).mean()

    model.temperature = float(min(np.geomspace(0.05, 20, 80), key=loss))
    for number in range(len(model.languages)):
        own = common[label == number, number]
        if len(own):
            middle = np.median(own)
            model.least_common[number] = middle - FURTHER * (middle - np.quantile(own, SUSPECT_SHARE)) - 0.5
    return model


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``lang_pred``, ``score`` and ``rejected`` of every document.

    Texts that are null or have no letter are ``und`` with score 0 and are
    rejected, as are texts whose subwords are too rare for their language.
    """

    def work(texts: list) -> dict:
        out = defaultdict(list)
        for text in texts:
            best, score, rejected = UNKNOWN, 0.0, True
            if model.languages and text and any(map(str.isalpha, text)):
                logits, common = model.judge(subwords(text))
                shares = softmax(logits[None] / model.temperature)[0]
                number = int(shares.argmax())
                best, score = model.languages[number], float(min(shares.max(), 1.0))
                rejected = bool(common[number] < model.least_common[number])
            out["lang_pred"].append(best)
            out["score"].append(score)
            out["rejected"].append(rejected)
        return out

    return annotate(docs, "lang_pred string, score double, rejected boolean", work, keep)
