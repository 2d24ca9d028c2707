"""Team statistics pages: clean cells, ingest audit, profiles.

A statistics source is one (league, season, category, side); it may be
fetched several times.  Pages are parsed once into rows
(``extract_stat_rows``); the rest are column expressions, a small join to
the name dictionary and aggregations keyed by team.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import flatten_header
from gridcast.functions.cleaning import clean_stat_value, is_marked_int_metric, is_ratio_metric
from gridcast.operators.names import canonicalize
from gridcast.session import materialize
from gridcast.sources.pages import extract_stat_rows

# Statistics categories and sides of every league-season, in page order.
STAT_CATEGORIES = ("totals", "passing", "rushing", "kickoff-returns", "punt-returns",
                   "punting", "scoring", "downs")
STAT_SIDES = ("offense", "defense")
# Categories whose feature names use a shorter word.
CATEGORY_FEATURE_NAMES = {"totals": "overall", "kickoff-returns": "kickoff", "punt-returns": "punt"}
# Metric name fragment of game-count columns, which are not features.
GAME_COUNT_MARKER = "Gms"
PAGE_META = ["league_code", "season", "category", "side", "fetched_at", "http_status"]
# Columns that tell of which fetch of which source a number is.
PAGE_KEYS = ["page_id", "league_code", "season", "category", "side", "fetched_at"]


# Parsing tasks per core for a table that a few tasks would read.
PARSE_TASKS_PER_CORE = 3


def spread(pages: DataFrame) -> DataFrame:
    """Pages over enough tasks to keep every core parsing.

    A stored table that already fills the cores is parsed where it is read,
    so its html never moves.  Only a small one, read by fewer tasks than
    there are cores, is dealt out.
    """
    cores = pages.sparkSession.sparkContext.defaultParallelism
    return pages if pages.rdd.getNumPartitions() >= cores else pages.repartition(cores * PARSE_TASKS_PER_CORE)


def parsed_stat_pages(pages: DataFrame) -> DataFrame:
    """Stored rows of ``parse_stat_pages``, for use by several branches of a plan."""
    return materialize(parse_stat_pages(pages))


def parse_stat_pages(pages: DataFrame) -> DataFrame:
    """Parse every fetched statistics page (status 200, html present).

    One marker row per page (``row_no`` 0) and one row per body row, with
    the page's league, season, category, side and fetch time.  Pages stored
    more than once count once.
    """
    keep = ["league_code", "season", "category", "side", "fetched_at"]
    ok = pages.where((F.col("http_status") == 200) & F.col("html").isNotNull()).select("page_id", *keep, "html")
    return extract_stat_rows(spread(ok), keep=keep, once=True)


def team_rows(parsed: DataFrame, teams: DataFrame) -> DataFrame:
    """The clean numbers of ``stat_cells``, one row per body row with its ``stats``.

    ``stats`` holds each metric column's name and value in page order.  Rows
    without a metric column are left out.
    """
    rows = canonicalize(parsed.where(F.col("row_no") > 0).withColumn("team", F.get("cells", 0)), teams, ["team"])
    columns = F.filter(F.sequence(F.lit(0), F.size("cells") - 1), lambda i: (i >= 1) & (
        F.array_position("names", F.get("names", i)) == i + 1))
    stats = F.transform(columns, lambda i: F.struct(
        F.get("names", i).alias("metric"), clean_stat_value("category", F.get("names", i), F.get("cells", i)).alias("value")))
    # Counting the columns, not the numbers, spares cleaning every cell twice.
    return rows.where((F.size("cells") > 0) & (F.size(columns) > 0)).select(*PAGE_KEYS, "row_no", "team", stats.alias("stats"))


def stat_cells(parsed: DataFrame, teams: DataFrame) -> DataFrame:
    """Clean numeric cells: one row per body row and metric column.

    ``team`` is the canonical name of the row's first cell; ``metric`` the
    flattened column name (a name repeated on a page keeps its first
    column); ``value`` the cell cleaned by its column's rule.
    """
    rows = parsed.where(F.col("row_no") > 0).withColumn("team", F.get("cells", 0))
    rows = canonicalize(rows, teams, ["team"])
    cells = rows.select(
        "page_id", "league_code", "season", "category", "side", "fetched_at", "row_no", "team",
        "names", F.posexplode("cells").alias("col_no", "cell"))
    cells = cells.where((F.col("col_no") >= 1) &
                        (F.array_position("names", F.get("names", F.col("col_no"))) == F.col("col_no") + 1))
    metric = F.get("names", F.col("col_no"))
    return cells.select(
        "page_id", "league_code", "season", "category", "side", "fetched_at", "row_no", "team",
        metric.alias("metric"), "col_no", F.col("cell").alias("raw"),
        clean_stat_value(F.col("category"), metric, F.col("cell")).alias("value"))


def ingest_stat_pages(pages: DataFrame, teams: DataFrame) -> DataFrame:
    """Clean statistics of every usable page, one row per team row and metric."""
    cells = stat_cells(parsed_stat_pages(pages), teams)
    return cells.select("page_id", "league_code", "season", "category", "side", "fetched_at",
                        "row_no", "team", "metric", "value")


def stat_column_cells(parsed: DataFrame) -> DataFrame:
    """Raw text of every metric cell with its page category and column name."""
    rows = parsed.where(F.col("row_no") > 0)
    cells = rows.select("category", "names", F.posexplode("cells").alias("col_no", "raw"))
    return cells.where(F.col("col_no") >= 1).select(
        "category", F.get("names", F.col("col_no")).alias("metric"), "raw")


def ratio_cells(parsed: DataFrame) -> DataFrame:
    cells = stat_column_cells(parsed)
    return cells.where(is_ratio_metric("category", "metric")).select("raw").distinct()


def marked_int_cells(parsed: DataFrame) -> DataFrame:
    cells = stat_column_cells(parsed)
    return cells.where(is_marked_int_metric("category", "metric")).select("raw").distinct()


def plain_number_cells(parsed: DataFrame) -> DataFrame:
    cells = stat_column_cells(parsed)
    plain = ~is_ratio_metric("category", "metric") & ~is_marked_int_metric("category", "metric")
    return cells.where(plain).select("raw").distinct()


def header_names(pages: DataFrame) -> DataFrame:
    """Each distinct (category, header path) of the selected tables with its
    flattened name, and whether that name collides with another column of
    the same page."""
    parsed = extract_stat_rows(spread(pages.where(F.col("html").isNotNull()).select("page_id", "category", "html")),
                               keep=["category"])
    tables = parsed.where((F.col("row_no") == 0) & F.col("table_found")).select(
        "category", "header_paths", "names")
    cols = tables.select("category", "names", F.explode("header_paths").alias("path"))
    cols = cols.withColumn("name", flatten_header("path"))
    cols = cols.withColumn("collides", F.size(F.filter("names", lambda n: n == F.col("name"))) > 1)
    return cols.groupBy("category", "path").agg(F.first("name").alias("name"), F.max("collides").alias("collides"))


def expected_sources(pages: DataFrame) -> DataFrame:
    """Every (league, season, category, side) a league-season should have."""
    grid = F.array(*[F.struct(F.lit(c).alias("category"), F.lit(s).alias("side"))
                     for c in STAT_CATEGORIES for s in STAT_SIDES])
    seasons = pages.select("league_code", "season").distinct()
    return seasons.select("league_code", "season", F.inline(grid))


def ingest_audit(pages: DataFrame, parsed: DataFrame | None = None) -> DataFrame:
    """Outcome of the latest fetch of every expected statistics source.

    ``missing`` (never fetched), ``failed`` (status not 200 or no html),
    ``no_table`` (no table with both classes), ``empty`` (no body row),
    else ``saved``; ``rows`` counts the body rows that were read.  Only the
    latest fetches are parsed, unless ``parsed`` has the parsed pages already.
    """
    meta = pages.select(
        "page_id", "league_code", "season", "category", "side", "fetched_at", "http_status",
        F.col("html").isNull().alias("no_html")).dropDuplicates(["page_id"])
    latest = meta.groupBy("league_code", "season", "category", "side").agg(
        F.max_by(F.struct("page_id", "fetched_at", "http_status", "no_html"),
                 F.struct("fetched_at", "page_id")).alias("p")).select(
        "league_code", "season", "category", "side", "p.*")
    if parsed is None:
        parsed = parsed_stat_pages(pages.join(latest.select("page_id"), "page_id", "left_semi"))
    marks = (parsed.where(F.col("row_no") == 0)
             .select("page_id", "table_found", "body_rows"))
    audit = (expected_sources(pages)
             .join(latest, ["league_code", "season", "category", "side"], "left")
             .join(marks, "page_id", "left"))
    outcome = (F.when(F.col("page_id").isNull(), "missing")
               .when((F.col("http_status") != 200) | F.col("no_html"), "failed")
               .when(~F.coalesce(F.col("table_found"), F.lit(False)), "no_table")
               .when(F.col("body_rows") == 0, "empty")
               .otherwise("saved"))
    return audit.select(
        "league_code", "season", "category", "side",
        F.col("fetched_at"), outcome.alias("outcome"),
        F.when(F.col("table_found"), F.col("body_rows")).otherwise(0).cast("int").alias("rows"))


def latest_fetch_cells(cells: DataFrame) -> DataFrame:
    """Cells, or team rows, of the latest fetch of each (league, season, category, side)."""
    pages = cells.select("page_id", "league_code", "season", "category", "side", "fetched_at").distinct()
    latest = pages.groupBy("league_code", "season", "category", "side").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return cells.join(latest.select("page_id"), "page_id", "left_semi")


def feature_name(metric, category, side) -> F.Column:
    """Feature name: metric, short category and side joined by '_'."""
    short = F.col(category) if isinstance(category, str) else category
    for long_name, short_name in CATEGORY_FEATURE_NAMES.items():
        short = F.when(short == long_name, F.lit(short_name)).otherwise(short)
    return F.concat_ws("_", F.col(metric) if isinstance(metric, str) else metric, short, F.col(side))


def team_profiles(cells: DataFrame, keys: tuple[str, ...] = ("league_code", "season")) -> DataFrame:
    """Long profile: one row per (keys, team, feature) with the value of the
    team's first row on the page; game-count metrics are dropped."""
    kept = cells.where(~F.col("metric").contains(GAME_COUNT_MARKER))
    kept = kept.withColumn("feature", feature_name("metric", "category", "side"))
    return kept.groupBy(*keys, "team", "feature").agg(
        F.min_by("value", "row_no").alias("value"))


def profile_maps(profiles: DataFrame, keys: tuple[str, ...] = ("league_code", "season")) -> DataFrame:
    """One row per (keys, team) with all its features as a map."""
    return profiles.groupBy(*keys, "team").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "value"))).alias("profile"))


def row_profiles(rows: DataFrame, keys: tuple[str, ...] = ("league_code", "season")) -> DataFrame:
    """``profile_maps`` of the ``team_profiles`` of ``team_rows``, in one step.

    A feature that a team has in several rows keeps the value of the first.
    """
    kept = F.filter("stats", lambda s: ~s["metric"].contains(GAME_COUNT_MARKER))
    named = F.transform(kept, lambda s: F.struct(
        feature_name(s["metric"], "category", "side").alias("feature"), F.col("row_no").alias("row_no"), s["value"].alias("value")))
    found = rows.select(*keys, "team", named.alias("found")).groupBy(*keys, "team").agg(F.flatten(F.collect_list("found")).alias("found"))
    found = found.withColumn("features", F.array_distinct("found.feature"))
    first = F.transform("features", lambda name: F.array_min(F.filter("found", lambda s: s["feature"] == name))["value"])
    values = F.when(F.size("features") == F.size("found"), F.col("found.value")).otherwise(first)
    return found.select(*keys, "team", F.map_from_arrays("features", values).alias("profile"))


def snapshot_changes(cells: DataFrame) -> DataFrame:
    """Change of each team metric between consecutive fetches of a source."""
    from pyspark.sql import Window

    first_rows = cells.groupBy("page_id", "league_code", "season", "category", "side",
                               "fetched_at", "team", "metric").agg(
        F.min_by("value", "row_no").alias("value"))
    per_fetch = first_rows.groupBy("league_code", "season", "category", "side", "team", "metric",
                                   "fetched_at").agg(
        F.max_by("value", "page_id").alias("value"))
    w = Window.partitionBy("league_code", "season", "category", "side", "team", "metric").orderBy("fetched_at")
    out = per_fetch.select("*", F.lag("value").over(w).alias("previous"),
                           F.row_number().over(w).alias("n"))
    return out.where(F.col("n") > 1).select(
        "league_code", "season", "category", "side", "team", "metric", "fetched_at",
        "previous", F.col("value").alias("current"),
        (F.col("value") - F.col("previous")).alias("change"))
