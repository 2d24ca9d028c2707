"""Column-level operators for wide tables.

The feature pipeline keeps statistics long, but wide tables (one column per
metric, as written by spreadsheets and the stage writers) need the same
renames, drops and home-minus-visitor differences.  Each operator is one
``select``, so Catalyst prunes and fuses them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import to_number


def select_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Keep the columns of ``mapping`` in its order, renamed to its values."""
    return df.select(*[F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()])


def drop_columns(df: DataFrame, names=(), contains=(), suffixes=()) -> DataFrame:
    """Drop columns by exact name, by case-sensitive substring or by suffix;
    names that are absent are ignored."""
    keep = [c for c in df.columns
            if c not in names and not any(s in c for s in contains) and not any(c.endswith(s) for s in suffixes)]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def suffix_columns(df: DataFrame, key: str, suffix: str) -> DataFrame:
    """Append ``suffix`` to every column name except ``key``."""
    return df.select(*[F.col(f"`{c}`").alias(c if c == key else f"{c}{suffix}") for c in df.columns])


def pair_diffs(df: DataFrame, left: str = "_home", right: str = "_visitor", out: str = "_diff") -> DataFrame:
    """For each column ending in ``left`` with a twin ending in ``right``,
    the numeric left value minus the right value as ``<base><out>``
    (null when either side is not a number); all left and right columns,
    paired or not, are then dropped."""
    cols = set(df.columns)
    bases = [c[: -len(left)] for c in df.columns if c.endswith(left) and f"{c[: -len(left)]}{right}" in cols]

    def num(c):
        return to_number(F.col(f"`{c}`").cast("string"))

    kept = [F.col(f"`{c}`") for c in df.columns if not (c.endswith(left) or c.endswith(right))]
    diffs = [(num(f"{b}{left}") - num(f"{b}{right}")).alias(f"{b}{out}") for b in bases]
    return df.select(*kept, *diffs)


def union_batches(frames: list[DataFrame]) -> DataFrame:
    """Append batches by column name, keeping duplicates; columns missing in
    a batch are null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
