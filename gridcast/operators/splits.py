"""Exact, reproducible splits and positions without a single-task sort.

A global ``row_number`` over a group puts the whole group in one task.
Instead rows are placed in ordered buckets (the top bits of a seeded hash,
or a date), bucket sizes are counted, their running offsets computed over
the small table of counts, and rows are ranked only inside their bucket.
The resulting position is the exact rank in the whole group, whatever the
partitioning, and no task holds more than one bucket of one group.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Bits of the 64-bit hash that pick a bucket: up to 65536 buckets per group.
HASH_BUCKET_SHIFT = 48
# Keys per bucket inside one date when ranking in time order.
KEY_BUCKET_SHIFT = 20


def seeded_hash(seed: int, key) -> F.Column:
    """A 64-bit hash of the key under a seed; the same on every cluster."""
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(F.lit(int(seed)).cast("long"), k)


def exact_positions(df: DataFrame, group: list[str], bucket: F.Column, order: list[str]) -> DataFrame:
    """Add ``position`` (1-based rank within the group by bucket then
    ``order``) and ``group_rows`` (rows of the group).

    ``bucket`` must not decrease along ``order`` within a group.
    """
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_run = (Window.partitionBy(*group).orderBy("_bucket")
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    w_all = Window.partitionBy(*group)
    offsets = counts.select(*group, "_bucket",
                            (F.sum("_n").over(w_run) - F.col("_n")).alias("_offset"),
                            F.sum("_n").over(w_all).alias("group_rows"))
    joined = tagged.join(offsets, [*group, "_bucket"])
    w_in = Window.partitionBy(*group, "_bucket").orderBy(*order)
    return (joined.withColumn("position", F.col("_offset") + F.row_number().over(w_in))
            .drop("_bucket", "_offset"))


def _ceil_share(n: F.Column, share: float) -> F.Column:
    frac = Fraction(share).limit_denominator(1_000_000)
    return ((n * frac.numerator + (frac.denominator - 1)) / F.lit(frac.denominator)).cast("long")


def _floor_share(n: F.Column, share: float) -> F.Column:
    frac = Fraction(share).limit_denominator(1_000_000)
    return (n * frac.numerator / F.lit(frac.denominator)).cast("long")


def random_split(df: DataFrame, key: str, group: list[str], seed: int = 54,
                 holdout: float = 0.2, part: str = "part") -> DataFrame:
    """Seeded split with exactly ceil(holdout * n) ``test`` rows per group.

    Membership depends only on the seed and the key.
    """
    h = seeded_hash(seed, key)
    ranked = exact_positions(df.withColumn("_h", h), group,
                             F.shiftright(F.col("_h"), HASH_BUCKET_SHIFT), ["_h", key])
    is_test = F.col("position") <= _ceil_share(F.col("group_rows"), holdout)
    return ranked.withColumn(part, F.when(is_test, "test").otherwise("train")).drop(
        "_h", "position", "group_rows")


def tail_holdout(df: DataFrame, group: list[str], date_col: str, key: str,
                 train_share: float = 0.8) -> DataFrame:
    """Time-ordered split: per group the first floor(train_share * n) rows by
    (date, key) are ``train``, the rest ``validation``; ``position`` is kept.

    Buckets are (date, key range), so even a date holding a large share of
    a group is ranked in many tasks; the key must be an integer."""
    day = F.coalesce(F.datediff(F.col(date_col), F.lit("1970-01-01")), F.lit(-(2 ** 31)))
    bucket = F.struct(day.alias("day"), F.shiftright(F.col(key), KEY_BUCKET_SHIFT).alias("block"))
    ranked = exact_positions(df, group, bucket, [date_col, key])
    is_train = F.col("position") <= _floor_share(F.col("group_rows"), train_share)
    return ranked.withColumn("part", F.when(is_train, "train").otherwise("validation")).drop("group_rows")


def largest_remainder(total: int, counts: dict) -> dict:
    """Split ``total`` over classes in proportion to ``counts``; leftover
    units go to the largest remainders, ties to the lower class."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    base = {c: (total * k) // n for c, k in counts.items()}
    rem = {c: (total * k) % n for c, k in counts.items()}
    left = total - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:left]:
        base[c] += 1
    return base


def stratified_split(df: DataFrame, key: str, label: str, seed: int = 1234,
                     holdout: float = 0.2) -> DataFrame:
    """Seeded train/validation/test split keeping each class's share.

    The holdout has ceil(holdout * n) rows, shared over classes by largest
    remainder; test takes ceil(half) of it with class quotas the same way,
    validation the rest.  Only the class counts (one row per class) reach
    the driver.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    frac = Fraction(holdout).limit_denominator(1_000_000)
    h = -(-n * frac.numerator // frac.denominator)
    hold = largest_remainder(h, counts)
    test = largest_remainder(-(-h // 2), hold)
    hold_map = F.create_map(*[x for c, q in hold.items() for x in (F.lit(c), F.lit(q))])
    test_map = F.create_map(*[x for c, q in test.items() for x in (F.lit(c), F.lit(q))])
    hashed = df.withColumn("_h", seeded_hash(seed, key))
    ranked = exact_positions(hashed, [label], F.shiftright(F.col("_h"), HASH_BUCKET_SHIFT), ["_h", key])
    pos = F.col("position")
    part = (F.when(pos <= F.element_at(test_map, F.col(label)), "test")
            .when(pos <= F.element_at(hold_map, F.col(label)), "validation")
            .otherwise("train"))
    return ranked.withColumn("part", part).drop("_h", "position", "group_rows")
