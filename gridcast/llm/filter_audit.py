"""What each text filter of a chain removes, in every order of the filters.

A document is fully described by the set of filters that it fails, its mask.
A mask decides the outcome of all 600 steps of the 120 orders, so it stands
for one wide integer with a 64-bit field for each outcome of each step.  The
integers of a part's documents are added up, and the fields of the sum are
the part's counts.  A field holds up to 2^63 documents, so none runs over
into the next.
"""

from __future__ import annotations

from functools import cache
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.text import annotate, narrow
from gridcast.session import ship_package, stored

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: Counts of each step, in the order of their fields.
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")
#: The filter that drops repeated texts; the others look at one text alone.
REPEATED = 1 << FILTERS.index("E")

FEWEST_WORDS = 200
DISTINCT_PERCENT = 50
CAPITAL_PERCENT = 3
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"

SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
          "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: str | None) -> int:
    """Mask of the filters A to D that a text fails; null counts as empty.

    A: few words.  B: few distinct words.  C: many capitals.  D: a symbol.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    failed = (
        len(words) < FEWEST_WORDS,
        100 * len(set(words)) < DISTINCT_PERCENT * len(words),
        100 * (len(data) - len(data.translate(None, CAPITALS))) > CAPITAL_PERCENT * len(text),
        len(data) != len(data.translate(None, SYMBOLS)),
    )
    return sum(1 << bit for bit, fails in enumerate(failed) if fails)


@cache
def outcomes(mask: int, good: bool, toxic: bool) -> int:
    """The wide integer of one document."""
    fields = np.zeros((len(ORDERS), len(FILTERS), len(COUNTS)), np.int64)
    for order, names in enumerate(ORDERS):
        gone = False
        for step, name in enumerate(names):
            own = 1 << FILTERS.index(name)
            fails = bool(mask & own)
            removed = fails and not gone
            fields[order, step] = (not (gone or fails), removed, fails and gone, mask == own, removed and good, removed and toxic)
            gone = gone or fails
    return int.from_bytes(fields.astype("<i8").tobytes(), "little")


def step_counts(masks: list[tuple[int, bool, bool, int]]) -> np.ndarray:
    """Counts by order, step and kind of ``(mask, good, toxic, documents)``."""
    total = sum(n * outcomes(mask, good, toxic) for mask, good, toxic, n in masks)
    shape = (len(ORDERS), len(FILTERS), len(COUNTS))
    return np.frombuffer(total.to_bytes(8 * shape[0] * shape[1] * shape[2], "little"), "<i8").reshape(shape)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Counts of every step of every filter order, for each value of ``part``.

    ``docs`` has ``doc_id``, ``text`` and the column ``part``; ``labels`` has
    ``doc_id``, ``quality`` and ``toxic``.  A null part counts as an empty
    one, a null text as an empty text.  Filter E fails a document whose text
    a smaller ``doc_id`` has too; rows that share their ``doc_id``, or have
    none, don't fail each other.  A document with several label rows is good
    or toxic if one of them says so.  An empty table has no parts and gives
    no rows.
    """

    def look(texts: list) -> dict:
        return {"mask": [text_failures(text) for text in texts],
                "digest": [xxhash.xxh3_128_digest((text or "").encode()) for text in texts]}

    kept = docs.select("doc_id", F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"), "text")
    facts = stored(annotate(kept, "mask int, digest binary", look, ["doc_id", "part"])
                   .select("document.*", "mask", "digest"), "filter-masks")
    first = stored(facts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                   .where("n > 1").select("digest", "first"), "repeated-texts")
    marks = (labels.where("quality = 1 or toxic = 1").groupBy("doc_id")
             .agg(F.max(F.expr("coalesce(quality = 1, false)")).alias("good"),
                  F.max(F.expr("coalesce(toxic = 1, false)")).alias("toxic")))
    repeated = F.when(F.col("doc_id") > F.col("first"), REPEATED).otherwise(0)
    masks = (facts.join(narrow(first), "digest", "left").join(marks, "doc_id", "left")
             .groupBy("part", F.col("mask").bitwiseOR(repeated).alias("mask"),
                      F.coalesce("good", F.lit(False)).alias("good"), F.coalesce("toxic", F.lit(False)).alias("toxic"))
             .agg(F.count("*").alias("n")))
    ship_package(docs.sparkSession)

    def tally(group: pa.Table) -> pa.Table:
        counts = step_counts(list(zip(*(group[c].to_pylist() for c in ("mask", "good", "toxic", "n")), strict=True)))
        which = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
        removed = counts[:, :, COUNTS.index("removed")]
        shares = np.array([removed[which == at].sum() for at in range(len(FILTERS))])
        steps = len(FILTERS)
        return pa.table({
            "part": pa.array([group["part"][0].as_py()] * counts[..., 0].size),
            "filter_order": pa.array(np.repeat(ORDERS, steps).tolist()),
            "step": pa.array(np.tile(np.arange(1, steps + 1, dtype=np.int32), len(ORDERS))),
            **{name: pa.array(counts[:, :, at].ravel()) for at, name in enumerate(COUNTS)},
            "shapley": pa.array(shares[which].ravel())})

    return masks.groupBy("part").applyInArrow(tally, SCHEMA)
