"""License notices in documents, by an exact set-similarity join.

Templates are token sets.  A text block meets a template when it contains
at least the template's share of its tokens.  Tokens are ordered from rare
to frequent by their document counts over the whole table; a block that
meets a template must then hold one of the template's first
``size - needed + 1`` tokens, so only blocks around those tokens are opened.
Length and position bounds drop more blocks before the sets are compared.

Phrases are templates that must be met in full and whose words must also
stand in order, which is checked last.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import annotate, letter_words, summarize

#: Words that must stand consecutively, and the label they give.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

#: License notices.  A block that contains most of one gives it its label, if it also
#: holds the phrases after the label, which tell the license from similar ones.
NOTICES = {
    "licensed under the apache license version 2 0": ("apache-2.0", "apache", "2 0"),
    "released under the mit license": ("mit", "mit license"),
    "permission is hereby granted free of charge to any person obtaining a copy of this software": ("mit",),
    "released under the bsd license": ("bsd", "bsd"),
    "redistribution and use in source and binary forms with or without modification are permitted": ("bsd",),
    "gnu general public license version 2": ("gpl-2.0", "license version 2"),
    "gnu general public license version 3": ("gpl-3.0", "license version 3"),
    "gnu lesser general public license": ("lgpl", "lesser general"),
    "this program is free software you can redistribute it and or modify it under the terms of the gnu": ("gpl", "gnu general"),
    "this source code form is subject to the terms of the mozilla public license": ("mpl", "mozilla"),
    "licensed under cc by nc 4 0": ("cc-by-nc", "by nc"),
    "licensed under cc by sa 4 0": ("cc-by-sa", "by sa"),
    "this work is licensed under a creative commons attribution license": ("cc-by", "attribution license"),
    "this work is licensed under a creative commons attribution noncommercial license": ("cc-by-nc", "noncommercial"),
    "this work is dedicated to the public domain": ("public-domain", "public domain"),
}

#: Share of a notice's tokens that a block must contain.
CONTAINMENT = 0.8


def holds(words: list[bytes], phrase: list[bytes]) -> bool:
    """Whether the phrase's words stand consecutively among ``words``."""
    return any(words[i:i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))


class Template:
    def __init__(self, text: str, label: str, share: float, order: dict[bytes, int], ordered: bool, *telling: str):
        self.words, self.label, self.ordered = text.encode().split(), label, ordered
        self.telling = [phrase.encode().split() for phrase in telling]
        self.tokens = sorted(set(self.words), key=lambda w: (order.get(w, 0), w))
        self.needed = math.ceil(share * len(self.tokens))
        self.prefix = self.tokens[:len(self.tokens) - self.needed + 1]
        self.members = frozenset(self.tokens)


def token_counts(docs: DataFrame, vocabulary: frozenset[bytes]) -> dict[bytes, int]:
    """Documents that hold each template token, over the whole table."""

    def count(lists: Iterator[list]) -> Iterator[dict]:
        found: Counter = Counter()
        for texts in lists:
            for text in texts:
                found.update(vocabulary.intersection(letter_words(text)))
        yield {"token": list(found), "n": list(found.values())}

    parts = summarize(docs, "token binary, n long", count)
    return {bytes(r.token): r.n for r in parts.groupBy("token").agg(F.sum("n").alias("n")).collect()}


def scan_licenses(docs: DataFrame, keep: list[str] | None = None, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, tuple[str, ...]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Mark the license phrases and notices of every document.

    Returns ``document`` (see ``annotate``), ``n_words``, ``n_base`` (places
    of phrases), ``first_word``/``last_word`` (their smallest and largest
    word position, null without one), ``base_labels``, ``labels`` (with
    those of notices) and ``score``, the best containment found (0 without
    any).  Null and empty texts have no words and no labels; repeated rows
    are judged alike.
    """
    vocabulary = frozenset(w for text in [*phrases, *notices] for w in text.encode().split())
    counts = token_counts(docs, vocabulary)
    templates = [Template(t, label, 1.0, counts, True) for t, label in phrases.items()]
    templates += [Template(t, label, containment, counts, False, *telling) for t, (label, *telling) in notices.items()]
    openers = defaultdict(list)
    for template in templates:
        for token in template.prefix:
            openers[token].append(template)
    openers = dict(openers)

    def blocks(words: list[bytes]) -> Iterator[tuple[Template, int, list[bytes]]]:
        """Blocks of twice a template's length, half overlapping, around its rare tokens."""
        seen = set()
        for at in [i for i, word in enumerate(words) if word in openers]:
            for template in openers[words[at]]:
                step = len(template.words)
                for number in (at // step - 1, at // step):
                    if number >= 0 and (id(template), number) not in seen:
                        seen.add((id(template), number))
                        yield template, number * step, words[number * step:(number + 2) * step]

    def judge(words: list[bytes]) -> tuple[set[int], set[str], set[str], float]:
        places, base, labels, score = set(), set(), set(), 0.0
        for template, start, block in blocks(words):
            if len(block) < template.needed:
                continue
            first = next(i for i, token in enumerate(template.tokens) if token in block)
            if len(template.tokens) - first < template.needed:
                continue
            shared = len(template.members.intersection(block))
            if shared < template.needed or not all(holds(block, phrase) for phrase in template.telling):
                continue
            if template.ordered:
                size = len(template.words)
                met = {(start + i, template.label) for i in range(len(block) - size + 1)
                       if block[i:i + size] == template.words}
                if not met:
                    continue
                places |= met
                base.add(template.label)
            labels.add(template.label)
            score = max(score, shared / len(template.tokens))
        return places, base, labels, score

    def work(texts: list) -> dict:
        out = defaultdict(list)
        for text in texts:
            words = letter_words(text)
            places, base, labels, score = judge(words)
            starts = [start for start, _ in places]
            out["n_words"].append(len(words))
            out["n_base"].append(len(places))
            out["first_word"].append(min(starts, default=None))
            out["last_word"].append(max(starts, default=None))
            out["base_labels"].append(",".join(sorted(base)))
            out["labels"].append(",".join(sorted(labels)))
            out["score"].append(score)
        return out

    return annotate(docs, "n_words long, n_base long, first_word long, last_word long, base_labels string, "
                          "labels string, score double", work, keep)
