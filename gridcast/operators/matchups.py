"""Matchup features: home-minus-visitor differences of team profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import home_win_label


def _empty_profile() -> F.Column:
    return F.create_map().cast("map<string,double>")


def attach_profiles(games: DataFrame, maps: DataFrame, keys: list[str],
                    home: str = "home", visitor: str = "visitor") -> DataFrame:
    """Left-join the team profile map twice, as home and as visitor."""
    h = maps.select(*[F.col(k).alias(f"_h_{k}") for k in keys], F.col("team").alias("_h_team"),
                    F.col("profile").alias("home_profile"))
    v = maps.select(*[F.col(k).alias(f"_v_{k}") for k in keys], F.col("team").alias("_v_team"),
                    F.col("profile").alias("visitor_profile"))
    cond_h = [games[k] == h[f"_h_{k}"] for k in keys] + [games[home] == h["_h_team"]]
    out = games.join(h, cond_h, "left")
    cond_v = [out[k] == v[f"_v_{k}"] for k in keys] + [out[visitor] == v["_v_team"]]
    out = out.join(v, cond_v, "left")
    return out.drop(*[f"_h_{k}" for k in keys], "_h_team", *[f"_v_{k}" for k in keys], "_v_team")


def feature_diffs(home_profile="home_profile", visitor_profile="visitor_profile") -> F.Column:
    """Map of every feature of either side to home value minus visitor value;
    null when a side lacks the team, the feature or a number."""
    hp = F.coalesce(F.col(home_profile), _empty_profile())
    vp = F.coalesce(F.col(visitor_profile), _empty_profile())
    return F.map_zip_with(hp, vp, lambda k, a, b: a - b)


def build_features(games: DataFrame, maps: DataFrame, keys: list[str], out_cols: list[str],
                   label: bool) -> DataFrame:
    """Feature differences for each game row, with the home-win label when asked."""
    joined = attach_profiles(games, maps, keys)
    cols = [F.col(c) for c in out_cols] + [feature_diffs().alias("features")]
    if label:
        cols.append(home_win_label("home_pts", "visitor_pts").alias("home_win"))
    return joined.select(*cols)


def feature_names(df: DataFrame, features: str = "features") -> list[str]:
    """Sorted names of every feature present in any row.

    The list is bounded by the width of the statistics tables, so it is
    collected to fix one feature order for models.
    """
    keys = df.select(F.explode(F.map_keys(F.col(features))).alias("k")).distinct()
    return sorted(r["k"] for r in keys.collect())


def complete_rows(df: DataFrame, features: str = "features",
                  names: list[str] | None = None) -> DataFrame:
    """Rows that hold every feature of ``names`` (by default every feature
    seen in ``df``) with a non-null value; a feature a row lacks counts as
    null."""
    names = feature_names(df, features) if names is None else names
    if not names:
        return df
    known = F.map_keys(F.map_filter(features, lambda k, v: v.isNotNull()))
    return df.where(F.size(F.array_intersect(known, F.array(*[F.lit(n) for n in names]))) == len(set(names)))
