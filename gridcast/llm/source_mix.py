"""Mix the sources of a document table to target weights.

Every source gets a budget of words.  Documents of a source are put in a
random but repeatable order by hashing their id, cut into ranges of that
order, and given the number of words before them: sums per range first,
then a running sum inside each range.  No range holds more than a few
thousand rows on average, however large a source is.  A source whose budget
exceeds its size is repeated whole, and the last pass stops at the exact
word where the budget ends.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridcast.llm.text import row_number
from gridcast.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MOST_REPEATS = 3
RANGE_ROWS = 2000


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Budget of each source: shares by weight, none above ``most`` times its size.

    ``sizes`` has one row per source with its ``source_size`` and ``n_docs``.
    Sources in name order (null last) take the weights in turn.  What a
    capped source leaves is shared by weight among the others: with sources
    ordered by size per weight, the level that uses up the total is found
    from running sums.
    """
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    turn = F.array(*[F.lit(w) for w in weights])
    return (sizes
            .withColumn("weight", turn[(F.row_number().over(named) - 1) % len(weights)])
            .withColumn("room", most * F.col("source_size") / F.col("weight"))
            .withColumn("left", F.sum("source_size").over(everything)
                        - F.coalesce(F.sum(most * F.col("source_size")).over(by_room), F.lit(0)))
            .withColumn("level", F.col("left") / (F.sum("weight").over(everything)
                                                  - F.coalesce(F.sum("weight").over(by_room), F.lit(0))))
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("room"), F.col("level"))).over(everything))
            .withColumn("target", F.least(most * F.col("source_size").cast("double"), F.col("level") * F.col("weight")))
            .select("source", "source_size", "n_docs", "target"))


def mix_sources(docs: DataFrame, keep: list[str] | None = None, weights: tuple[int, ...] = WEIGHTS,
                most: int = MOST_REPEATS) -> DataFrame:
    """Words that the mix takes from every document.

    Returns ``document`` (the columns ``keep``), ``size`` in words,
    ``source_size``, ``target`` of its source and ``taken``, repeats
    counted.  Null and empty texts have size 0 and nothing is taken of them.
    Rows without a source form a source of their own; equal rows are mixed
    one by one.
    """
    kept = docs.columns if keep is None else keep
    sized = stored(docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("document"), F.col("source").cast("string").alias("source"),
        F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(29)).alias("key"), F.xxhash64("text").alias("tie")), "mix-sizes")
    sources = stored(source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs")),
        weights, most), "mix-targets").withColumnRenamed("source", "name")

    def part(key: Column, n_docs: Column) -> Column:
        """Number of the key's range; ranges of a source hold equal spans of hash values."""
        return F.floor((key / F.lit(2.0 ** 64) + 0.5) * F.ceil(n_docs / RANGE_ROWS))

    rows = (sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
            .withColumn("range", part(F.col("key"), F.col("n_docs"))))
    before = Window.partitionBy("from_source").orderBy("from_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stored(rows.groupBy(F.col("source").alias("from_source"), F.col("range").alias("from_range"))
                     .agg(F.sum("size").alias("words"))
                     .withColumn("offset", F.coalesce(F.sum("words").over(before), F.lit(0))), "mix-offsets")
    inside = (Window.partitionBy("source", "range").orderBy("key", "tie", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    budget = F.round("target").cast("long")
    whole = F.coalesce(F.expr("try_divide(cast(round(target) as long), source_size)").cast("long"), F.lit(0))
    return (rows.join(offsets, F.col("source").eqNullSafe(F.col("from_source")) & (F.col("range") == F.col("from_range")))
            .withColumn("start", F.col("offset") + F.coalesce(F.sum("size").over(inside), F.lit(0)))
            .withColumn("passes", whole)
            .withColumn("rest", budget - F.col("passes") * F.col("source_size") - F.col("start"))
            .withColumn("taken", F.col("passes") * F.col("size")
                        + F.greatest(F.lit(0), F.least("rest", "size")))
            .select("document", "size", "source_size", "target", "taken"))


def write_out_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """The mixed documents themselves: a row for each pass over a document.

    Adds ``mix_pass`` (from 1) to the columns of ``docs``, or replaces it.  The document at
    which a source's budget ends is cut after its last word taken.
    Documents of which nothing is taken are left out.  ``docs`` must be a
    stored table, since its rows are matched by their position.
    """
    place = row_number(docs).alias("row")
    taken = (mix_sources(docs.select("doc_id", "text", "source", place), ["row"], weights, most)
             .where("taken > 0").select("document.row", "size", "taken"))
    rows = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), place).join(taken, "row")
            .withColumn("mix_pass", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
            .withColumn("words", F.least("size", F.col("taken") - (F.col("mix_pass") - 1) * F.col("size")).cast("int")))
    word_ends = F.split("document.text", r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])")
    text = F.when(F.col("words") < F.col("size"), F.array_join(F.slice(word_ends, F.lit(1), F.col("words")), "")
                  ).otherwise(F.col("document.text"))
    return rows.select(*[text.alias(c) if c == "text" else F.col(f"document.`{c}`") for c in docs.columns if c != "mix_pass"],
                       "mix_pass")
