"""Near duplicates found by MinHash bands and confirmed after odd sketches.

Each set of word shingles is sampled by 180 MinHash values.  Sets that agree
on all five values of one of 36 bands meet; a pair that shares 85 % of its
shingles meets in none with a chance under 10^-9.  Many pairs that meet share
little, such as documents around a common passage.  Their odd sketches tell:
a sketch is a bitmap in which every MinHash value flips one bit, so equal
values cancel out between two sketches, and the bits in which they differ
count the unequal ones.  Only sets that are alike by their sketches have
their texts read and are compared in full.

Copies of one text may be more than a task can hold.  They are joined through
a few of them that every task gets, and not by comparing all with all.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.llm.components import components
from gridcast.llm.near_duplicates import shingles
from gridcast.llm.text import annotate, narrow, row_number
from gridcast.session import ship_package, stored

#: Words of a shingle, and overlap in percent of the union at which two sets link.
SHINGLE, PERCENT = 3, 85
BANDS, VALUES = 36, 5
BITS = 512
#: How far, in standard deviations, a linked pair's sketches may understate it.
SLACK = 6.5
#: Sketches, and shingles of whole sets, that one block of a large cluster holds, about.
BLOCK_SKETCHES, BLOCK_SHINGLES = 20_000, 2_000_000
#: Sets that every block of a large cluster holds.
GUIDES = 8

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.random.default_rng(5).integers(1 << 63, size=BANDS * VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def samples(tokens: np.ndarray) -> np.ndarray:
    """Smallest value of the set under each of the MinHash functions."""
    least = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for at in range(0, len(tokens), 256):
        least = np.minimum(least, (tokens[at:at + 256, None] * _FACTORS).min(axis=0))
    return least


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX
    return values ^ (values >> np.uint64(29))


def band_keys(least: np.ndarray) -> np.ndarray:
    """One hash for each band, different between bands."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, VALUES).T:
        keys = mixed(keys * _MIX + column)
    return keys.view(np.int64)


def odd_sketch(least: np.ndarray) -> bytes:
    """Bitmap whose bits tell whether an odd number of the samples fell on them."""
    spot = mixed(least + np.arange(len(least), dtype=np.uint64) * _MIX) >> np.uint64(64 - BITS.bit_length() + 1)
    return np.packbits(np.bincount(spot.astype(np.int64), minlength=BITS) & 1).tobytes()


def most_different(percent: int) -> int:
    """Bits in which the sketches of two sets with this overlap can differ."""
    n = BANDS * VALUES
    unequal = n * (1 - percent / 100) + SLACK * math.sqrt(n * percent / 100 * (1 - percent / 100))
    return math.ceil(BITS / 2 * (1 - (1 - 2 / BITS) ** (2 * unequal))) + BITS // 64


def reached(sketches: np.ndarray, most: int, confirm=None) -> np.ndarray:
    """Number of the first set from which links lead to each set.

    ``sketches`` has a row of 64-bit words for each set.  A set is compared
    once with those that no earlier one has reached, so copies of one text
    take few comparisons.  ``confirm(i, others)`` tells which others really
    link with ``i``.
    """
    root = np.full(len(sketches), -1)
    left = np.arange(len(sketches))
    for start in range(len(sketches)):
        if root[start] >= 0:
            continue
        root[start], waiting = start, [start]
        left = left[left != start]
        while waiting and len(left):
            now = waiting.pop()
            close = np.bitwise_count(sketches[left] ^ sketches[now]).sum(axis=1, dtype=np.int64) <= most
            if confirm is not None and close.any():
                close[close] = confirm(now, left[close])
            root[left[close]] = start
            waiting.extend(left[close].tolist())
            left = left[~close]
    return root


def linked_sets(sets: list[np.ndarray], percent: int):
    """A function that tells which ``others`` overlap with set ``i`` by ``percent`` of the union."""
    size = np.array([len(s) for s in sets])

    def confirm(i: int, others: np.ndarray) -> np.ndarray:
        fits = np.minimum(size[i], size[others]) * 100 >= percent * np.maximum(size[i], size[others])
        out = np.zeros(len(others), bool)
        if fits.any():
            flat = np.concatenate([sets[j] for j in others[fits]])
            at = np.minimum(np.searchsorted(sets[i], flat), len(sets[i]) - 1)
            starts = np.concatenate([[0], np.cumsum(size[others[fits]])[:-1]])
            both = np.add.reduceat((sets[i][at] == flat).astype(np.int64), starts)
            out[fits] = 100 * both >= percent * (size[i] + size[others[fits]] - both)
        return out

    return confirm


def joined_sets(members: DataFrame, weight: str, most: int, look: Callable[[DataFrame], DataFrame],
                groups: DataFrame | None = None) -> DataFrame:
    """``id`` and ``component`` of the sets that links join, of any number.

    ``members`` has ``set_id``, ``row``, ``component`` and ``weight``; only sets
    of one component can link.  ``look`` takes sets with their task (columns
    ``component``, ``i`` and ``j``) and gives a pair ``a``, ``b`` for each set
    and one that links lead to within the task.

    A component heavier than ``most`` is cut into blocks.  Each block also gets
    the same few guides, so that copies of one text, however many, are joined
    through them in one pass.  Then only sets outside of the largest joined
    part still have to meet the others.  With ``groups``, rows like those of
    ``members`` in which any two sets that link share a ``component``, they
    meet within these smaller groups.
    """
    sizes = (members.groupBy("component").agg(F.ceil(F.sum(weight) / most).cast("int").alias("blocks"), F.count("*").alias("sets"))
             .where("sets > 1").drop("sets"))
    dealt = stored(members.join(sizes, "component").withColumn("i", F.pmod(F.hash("set_id"), F.col("blocks")))
                   .withColumn("j", F.col("i")), "dealt-sets")
    large = dealt.where("blocks > 1")
    if large.isEmpty():
        return components(stored(look(dealt), "links"))

    chosen = F.array(*[F.min_by("set_id", F.xxhash64("set_id", F.lit(n))) for n in range(GUIDES)])
    guides = large.groupBy("component").agg(F.array_distinct(chosen).alias("guides")).select(
        "component", F.explode("guides").alias("set_id"))
    guides = (large.join(guides, ["component", "set_id"])
              .withColumn("i", F.explode(F.expr("filter(sequence(0, blocks - 1), b -> b != i)"))).withColumn("j", F.col("i")))
    links = stored(look(stored(dealt.unionByName(guides), "guided-sets")), "links")

    parts = components(links).select(F.col("id").alias("set_id"), F.col("component").alias("part"))
    open_ = large if groups is None else groups.join(large.select("set_id"), "set_id", "left_semi")
    open_ = stored(open_.select("component", "set_id", "row", weight).join(parts, "set_id", "left")
                   .withColumn("part", F.coalesce("part", "set_id")), "joined-parts")
    blocks = (open_.groupBy("component", "part").agg(F.sum(weight).alias("weight"))
              .groupBy("component").agg(F.max(F.struct("weight", "part")).alias("main"), F.sum("weight").alias("total"))
              .where("total > main.weight")
              .select("component", F.col("main.part").alias("main"), (F.col("total") <= most).alias("fits"),
                      F.ceil((F.col("total") - F.col("main.weight")) / most).cast("int").alias("rest_blocks"),
                      F.ceil(F.col("main.weight") / most).cast("int").alias("main_blocks")))
    own = F.expr("if(fits, 0, if(part = main, rest_blocks + pmod(hash(set_id), main_blocks), pmod(hash(set_id), rest_blocks)))")
    met = F.expr("if(fits, array(0), filter(sequence(0, if(part = main, 0, main_blocks) + rest_blocks - 1), b -> b != own))")
    again = (open_.join(blocks, "component").withColumn("own", own).withColumn("met", F.explode(met))
             .select("component", "set_id", "row", F.least("own", "met").alias("i"), F.greatest("own", "met").alias("j")))
    return components(links.union(stored(look(stored(again, "open-sets")), "links")))


def sketched_duplicates(docs: DataFrame, percent: int = PERCENT, keep: list[str] | None = None,
                        words_each: int = SHINGLE) -> DataFrame:
    """Component of every document under near-duplicate links.

    Two documents link when their sets of shingles, of ``words_each`` words
    without regard to case, overlap by ``percent`` of their union; a shorter
    text is one shingle.  Returns ``document``, ``n_shingles``,
    ``component_id`` (the smallest ``doc_id`` that links reach, the
    document's own included) and ``kept``, true for the document with that
    id.  Texts that are null or have no word link with nothing and are kept.
    Repeated rows link with each other and are all kept if their id is the
    smallest.  A null ``doc_id`` takes the smallest id of its component; with
    none in it, ``component_id`` is null and the row is kept.  ``docs`` must
    be a stored table, since its rows are read twice and matched by position.
    """
    spark, most = docs.sparkSession, most_different(percent)
    kept = docs.columns if keep is None else keep
    numbered = docs.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("document"), "doc_id", "text",
                           row_number(docs).alias("row"))

    def describe(texts: list) -> dict:
        sets = [shingles(text, words_each) for text in texts]
        least = [samples(s) if len(s) else None for s in sets]
        return {"n": [len(s) for s in sets],
                "set_id": [xxhash.xxh3_64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets],
                "keys": [None if low is None else band_keys(low) for low in least],
                "sketch": [None if low is None else odd_sketch(low) for low in least]}

    rows = stored(annotate(numbered.select("doc_id", "row", "text"),
                           "n long, set_id long, keys array<bigint>, sketch binary", describe, ["doc_id", "row"])
                  .select("document.*", "n", "set_id", "keys", "sketch"), "sketched-sets")
    classes = stored(rows.where("set_id is not null").groupBy("set_id")
                     .agg(F.min("row").alias("row"), F.min("doc_id").alias("doc_id"), F.first("n").alias("n")), "sketch-classes")
    one_each = narrow(classes.select("row"))

    # Sets that meet in a band, directly or through others.
    keys = rows.join(one_each, "row", "left_semi").select("set_id", "row", F.explode("keys").alias("key"))
    lowest = keys.groupBy("key").agg(F.min("set_id").alias("low"), F.count("*").alias("n")).where("n > 1")
    bands = stored(keys.join(lowest, "key").select("set_id", "row", "key", "low"), "shared-bands")
    met = components(bands.select(F.col("set_id").alias("a"), F.col("low").alias("b")))
    ship_package(spark)

    def alike(group: pa.Table) -> pa.Table:
        ids = np.asarray(group["set_id"])
        sketches = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
        return pa.table({"a": ids, "b": ids[reached(sketches, most)]})

    def compare(group: pa.Table) -> pa.Table:
        ids = np.asarray(group["set_id"])
        sets = [shingles(text, words_each) for text in group["text"].to_pylist()]
        sketches = np.frombuffer(b"".join(odd_sketch(samples(s)) for s in sets), np.uint64).reshape(len(ids), -1)
        return pa.table({"a": ids, "b": ids[reached(sketches, most, linked_sets(sets, percent))]})

    def look(table: DataFrame, column: str, run: Callable[[pa.Table], pa.Table]) -> Callable[[DataFrame], DataFrame]:
        """Read ``column`` for the sets of each task and ``run`` the task on it."""
        return lambda tasks: (table.select("row", column).join(narrow(tasks.select("row", "set_id", "component", "i", "j")), "row")
                              .groupBy("component", "i", "j").applyInArrow(run, "a long, b long"))

    def clustered(found: DataFrame) -> DataFrame:
        return classes.select("set_id", "row", "n", F.lit(1).alias("one")).join(found, F.col("set_id") == F.col("id")).drop("id")

    by_band = bands.select("set_id", "row", F.col("key").alias("component"), F.lit(1).alias("one"))
    close = joined_sets(clustered(met), "one", BLOCK_SKETCHES, look(rows, "sketch", alike), by_band)
    merged = joined_sets(clustered(close), "n", BLOCK_SHINGLES, look(numbered, "text", compare))

    named = (classes.join(merged, F.col("set_id") == F.col("id"), "left")
             .select(F.col("set_id").alias("class"), "doc_id", F.coalesce("component", "set_id").alias("component")))
    smallest = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(smallest, "component").select("class", "component_id")
    component = F.coalesce("component_id", "doc_id")
    out = rows.join(named, F.col("set_id") == F.col("class"), "left").select(
        "doc_id", "row", F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.isnull(component)).alias("kept"))
    if kept == ["doc_id"]:
        return out.select(F.struct("doc_id").alias("document"), "n_shingles", "component_id", "kept")
    return numbered.select("document", "row").join(out.drop("doc_id"), "row").drop("row")
