"""Canonical team names by the league name dictionary.

A raw name becomes the dictionary name of its league with the smallest
priority that occurs in it as a case-sensitive substring; without one it
is the raw text stripped of outer white space.  Only the distinct raw
names of each league are matched against the dictionary, so the cost depends
on the number of distinct names, not on the number of rows that carry them.
A raw name is cut into its substrings of the lengths that the league's names
have, and these are joined with the dictionary by equality.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import strip_key
from gridcast.session import stored


def name_map(raw_names: DataFrame, teams: DataFrame, league_col: str = "league_code",
             raw_col: str = "raw") -> DataFrame:
    """Canonical name of each distinct (league, raw name).

    Returns ``league_code, raw, canonical, matched``; ``matched`` says whether
    a dictionary name was found.  Null raw names are left out.
    """
    names = (raw_names.select(F.col(league_col).alias("league_code"), F.col(raw_col).alias("raw"))
             .where(F.col("raw").isNotNull()).distinct())
    dictionary = teams.where(F.col("name").isNotNull()).select(
        "league_code", F.col("name").alias("part"), F.col("priority").alias("d_priority"))
    lengths = dictionary.groupBy("league_code").agg(F.collect_set(F.length("part")).alias("lengths"))
    parts = F.expr("""array_distinct(flatten(transform(
        filter(lengths, n -> n <= length(raw)),
        n -> transform(sequence(1, length(raw) - n + 1), at -> substring(raw, at, n)))))""")
    cut = names.join(lengths, "league_code").select("league_code", "raw", F.explode(parts).alias("part"))
    hits = names.join(cut.join(dictionary, ["league_code", "part"]).withColumnRenamed("part", "d_name"),
                      ["league_code", "raw"], "left")
    best = hits.groupBy("league_code", "raw").agg(
        F.min_by("d_name", F.struct("d_priority", "d_name")).alias("d_name"))
    return best.select(
        "league_code", "raw",
        F.coalesce(F.col("d_name"), strip_key("raw")).alias("canonical"),
        F.col("d_name").isNotNull().alias("matched"),
    )


def team_map(raw_names: DataFrame, teams: DataFrame) -> DataFrame:
    """Team that each distinct (league, raw name) means as a whole.

    Without outer white space it is looked up as a name, then as a name
    ignoring case, then as a short code; the smallest priority wins.
    Returns ``league_code, raw, canonical, matched``; ``canonical`` is null for
    unknown teams.
    """
    names = raw_names.select("league_code", "raw").where(F.col("raw").isNotNull()).distinct()
    text = strip_key("raw")
    tried = names.select("league_code", "raw", F.posexplode(F.array(text, F.lower(text), text)).alias("rule", "key"))
    known = teams.select("league_code", "name", "priority",
                         F.posexplode(F.array("name", F.lower("name"), "short_code")).alias("rule", "key"))
    best = tried.join(known, ["league_code", "rule", "key"]).groupBy("league_code", "raw").agg(
        F.min_by("name", F.struct("rule", "priority", "name")).alias("canonical"))
    return names.join(best, ["league_code", "raw"], "left").withColumn("matched", F.col("canonical").isNotNull())


def combined_name_map(raw_names: DataFrame, teams: DataFrame) -> DataFrame:
    """``name_map``, with names that it does not know looked up by ``team_map``."""
    whole = team_map(raw_names, teams).select("league_code", "raw", F.col("canonical").alias("team"))
    return name_map(raw_names, teams).join(whole, ["league_code", "raw"]).select(
        "league_code", "raw",
        F.when(F.col("matched"), F.col("canonical")).otherwise(F.coalesce("team", "canonical")).alias("canonical"),
        (F.col("matched") | F.col("team").isNotNull()).alias("matched"))


def canonicalize(df: DataFrame, teams: DataFrame, name_cols: list[str],
                 league_col: str = "league_code", keep_matched: bool = False,
                 rule: Callable[[DataFrame, DataFrame], DataFrame] = name_map) -> DataFrame:
    """Replace each name column of ``df`` by its canonical name under ``rule``.

    The map of distinct names is built once and stored, so ``df`` is read
    once for it and once for the result.

    With ``keep_matched`` a boolean ``<col>_matched`` column tells whether
    the dictionary knew the name.
    """
    raws = df.select(F.col(league_col).alias("league_code"), F.explode(F.array(*name_cols)).alias("raw"))
    mapping = stored(rule(raws, teams), "team-names")
    out = df
    for c in name_cols:
        m = mapping.select(F.col("league_code").alias(f"_l_{c}"), F.col("raw").alias(f"_r_{c}"),
                           F.col("canonical").alias(f"_c_{c}"), F.col("matched").alias(f"_m_{c}"))
        out = out.join(m, (out[league_col] == m[f"_l_{c}"]) & (out[c] == m[f"_r_{c}"]), "left")
        out = out.withColumn(c, F.col(f"_c_{c}"))
        if keep_matched:
            out = out.withColumn(f"{c}_matched", F.coalesce(F.col(f"_m_{c}"), F.lit(False)))
        out = out.drop(f"_l_{c}", f"_r_{c}", f"_c_{c}", f"_m_{c}")
    return out
