"""Schedule pages: week sections, game rows and the game lists of a season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridcast.functions import parse_date, parse_week, strip_key
from gridcast.functions.cleaning import INTEGER_PATTERN
from gridcast.operators.names import canonicalize
from gridcast.operators.stats import spread
from gridcast.session import materialize
from gridcast.sources.pages import extract_schedule_rows

# Cells of a game row: date, visitor, visitor points, home, home points.
GAME_CELLS = 5
DATE_CELL, VISITOR_CELL, VISITOR_PTS_CELL, HOME_CELL, HOME_PTS_CELL = range(GAME_CELLS)


def parsed_schedule_pages(pages: DataFrame, usable_only: bool = True) -> DataFrame:
    """Stored rows of ``parse_schedule_pages``, for use by several branches of a plan."""
    return materialize(parse_schedule_pages(pages, usable_only))


def parse_schedule_pages(pages: DataFrame, usable_only: bool = True) -> DataFrame:
    """Parse schedule pages once; with ``usable_only`` only fetches with
    status 200 are read."""
    keep = ["league_code", "season", "fetched_at"]
    p = pages.where(F.col("html").isNotNull())
    if usable_only:
        p = p.where(F.col("http_status") == 200)
    return extract_schedule_rows(spread(p.select("page_id", *keep, "html")), keep=keep, once=True, markup=False)


def sections(parsed: DataFrame) -> DataFrame:
    """One row per week section: page, number, raw title and week."""
    return (parsed.where(F.col("section_no").isNotNull() & F.col("row_no").isNull())
            .select("page_id", "league_code", "season", "section_no", "header", "table_found",
                    parse_week("header").alias("week")))


def game_rows(parsed: DataFrame) -> DataFrame:
    """Table rows of every section, with the number of ``td`` cells."""
    return (parsed.where(F.col("row_no").isNotNull())
            .withColumn("n_td", F.size("cell_texts")))


def preferred_text(span_texts, cell_texts, i: int) -> F.Column:
    """Text of cell ``i``: its full-text span when present, else the whole cell."""
    return strip_key(F.coalesce(F.get(F.col(span_texts), i), F.get(F.col(cell_texts), i)))


def parse_points(text) -> F.Column:
    """Points: an integer, null when blank or not numeric."""
    t = strip_key(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def kept_sections(secs: DataFrame) -> DataFrame:
    """Last section with a games table of every (page, week)."""
    return (secs.where(F.col("table_found"))
            .groupBy("page_id", "week").agg(F.max("section_no").alias("section_no")))


def repeated_weeks(secs: DataFrame, rows: DataFrame) -> DataFrame:
    """Weeks listed in more than one section of a page, the section kept and
    the game rows dropped with the others."""
    per_week = secs.groupBy("page_id", "week").agg(
        F.count(F.lit(1)).cast("int").alias("sections"),
        F.max("section_no").cast("int").alias("kept_section"))
    repeated = per_week.where(F.col("sections") >= 2)
    row_counts = rows.groupBy("page_id", "section_no").agg(F.count(F.lit(1)).alias("n"))
    sec_rows = (secs.select("page_id", "section_no", "week")
                .join(row_counts, ["page_id", "section_no"], "left"))
    dropped = (sec_rows.join(repeated, ["page_id", "week"])
               .where(F.col("section_no") != F.col("kept_section"))
               .groupBy("page_id", "week").agg(F.sum(F.coalesce("n", F.lit(0))).cast("int").alias("dropped_rows")))
    return (repeated.join(dropped, ["page_id", "week"], "left")
            .select("page_id", "week", "sections", "kept_section",
                    F.coalesce("dropped_rows", F.lit(0)).cast("int").alias("dropped_rows")))


def latest_usable_pages(parsed: DataFrame) -> DataFrame:
    """Per (league, season) the latest fetch that holds at least one section."""
    marks = parsed.where(F.col("section_no").isNull() & (F.col("sections") >= 1))
    return marks.groupBy("league_code", "season").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))


def schedule_games(parsed: DataFrame, teams: DataFrame) -> DataFrame:
    """One row per listed game of each league-season's latest usable page.

    Only the last section of a repeated week counts; rows with fewer than
    five cells are skipped; names become canonical; points are integers or
    null; dates parse as month/day/year or are null.
    """
    latest = latest_usable_pages(parsed)
    keep = kept_sections(sections(parsed))
    rows = (game_rows(parsed).where(F.col("n_td") >= GAME_CELLS)
            .join(latest.select("page_id"), "page_id", "left_semi")
            .join(keep, ["page_id", "section_no"]))
    games = rows.select(
        "league_code", "season", "page_id", F.col("section_no").cast("int").alias("section_no"),
        F.col("row_no").cast("int").alias("row_no"), F.col("week").cast("int").alias("week"),
        preferred_text("span_texts", "cell_texts", DATE_CELL).alias("date_text"),
        preferred_text("span_texts", "cell_texts", VISITOR_CELL).alias("visitor"),
        parse_points(preferred_text("span_texts", "cell_texts", VISITOR_PTS_CELL)).alias("visitor_pts"),
        preferred_text("span_texts", "cell_texts", HOME_CELL).alias("home"),
        parse_points(preferred_text("span_texts", "cell_texts", HOME_PTS_CELL)).alias("home_pts"))
    games = canonicalize(games, teams, ["visitor", "home"])
    return games.select(
        "league_code", "season", "page_id", "section_no", "row_no", "week", "date_text",
        parse_date("date_text").alias("game_date"), "visitor", "visitor_pts", "home", "home_pts")


def short_rows(parsed: DataFrame) -> DataFrame:
    """Per page, table rows skipped for having fewer than five cells."""
    return (game_rows(parsed).where(F.col("n_td") < GAME_CELLS)
            .groupBy("page_id", "league_code", "season").agg(F.count(F.lit(1)).alias("short_rows")))


def training_games(games: DataFrame, final_week: int = 14) -> DataFrame:
    """Games of weeks 1 to ``final_week`` with their points (blank points stay null)."""
    return games.where(F.col("week").between(1, final_week)).select(
        "league_code", "season", "section_no", "row_no", "week", "date_text",
        "visitor", "visitor_pts", "home", "home_pts")


def upcoming_games(games: DataFrame, first_week: int = 15) -> DataFrame:
    """Games from ``first_week`` on, without points."""
    return games.where(F.col("week") >= first_week).select(
        "league_code", "season", "section_no", "row_no", "week", "date_text", "visitor", "home")


def played_later_games(games: DataFrame, as_of: str, first_week: int = 15) -> DataFrame:
    """Games from ``first_week`` on dated on or before the day before ``as_of``."""
    cutoff = F.date_sub(F.to_date(F.lit(as_of)), 1)
    return games.where((F.col("week") >= first_week) & (F.col("game_date") <= cutoff)).select(
        "league_code", "season", "section_no", "row_no", "week", "game_date",
        "visitor", "visitor_pts", "home", "home_pts")
