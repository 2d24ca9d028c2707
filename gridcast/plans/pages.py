"""Jobs over stored schedule and statistics pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.functions import (
    parse_marked_int,
    parse_ratio,
    parse_week,
    strip_key,
    to_number,
)
from gridcast.operators import schedule as sch
from gridcast.operators import stats as st
from gridcast.operators.gaps import fill_gaps, read_marked_lengths
from gridcast.operators.matchups import build_features, complete_rows
from gridcast.session import materialize, scratch_path
from gridcast.sources.pages import extract_schedule_rows
from gridcast.sources.tables import read_table, written

GAME_KEY = ["league_code", "season", "section_no", "row_no"]


def _teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "teams").select("league_code", "name", "priority")


def parse_week_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week number of every distinct section title of the schedule pages."""
    pages = read_table(spark, data_dir, "schedule_pages").select("page_id", "html")
    rows = extract_schedule_rows(pages)
    titles = rows.where(F.col("section_no").isNotNull() & F.col("row_no").isNull()).select(
        F.col("header")).distinct()
    return titles.select("header", parse_week("header").alias("week"))


def preferred_cell_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chosen text of each distinct date, visitor and home cell markup."""
    pages = read_table(spark, data_dir, "schedule_pages").select("page_id", "html")
    rows = sch.game_rows(extract_schedule_rows(pages)).where(F.col("n_td") >= sch.GAME_CELLS)
    cells = rows.select(F.posexplode(F.arrays_zip("span_texts", "cell_texts", "cell_htmls")).alias("i", "c"))
    cells = cells.where(F.col("i").isin(sch.DATE_CELL, sch.VISITOR_CELL, sch.HOME_CELL))
    chosen = cells.select(F.col("c.cell_htmls").alias("cell_html"),
                          strip_key(F.coalesce(F.col("c.span_texts"), F.col("c.cell_texts"))).alias("text"))
    return chosen.groupBy("cell_html").agg(F.first("text").alias("text"))


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened column name of every distinct header path of the statistics tables."""
    pages = read_table(spark, data_dir, "stat_pages").select("page_id", "category", "html")
    return st.header_names(pages)


def _parsed_stats(spark: SparkSession, data_dir: str, categories: tuple[str, ...] = st.STAT_CATEGORIES) -> DataFrame:
    pages = read_table(spark, data_dir, "stat_pages")
    return st.parsed_stat_pages(pages.where(F.col("category").isin(*categories)))


def parse_ratio_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of every distinct made/attempted cell of the scoring pages."""
    raw = st.ratio_cells(_parsed_stats(spark, data_dir, ("scoring",)))
    return raw.select("raw", parse_ratio("raw").alias("value"))


def parse_marked_ints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of every distinct longest-return cell of the return pages."""
    raw = st.marked_int_cells(_parsed_stats(spark, data_dir, ("kickoff-returns", "punt-returns")))
    return raw.select("raw", parse_marked_int("raw").alias("value"))


def parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value of every distinct plain statistics cell."""
    raw = st.plain_number_cells(_parsed_stats(spark, data_dir))
    return raw.select("raw", to_number("raw").alias("value"))


def ingest_stat_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean numeric statistics of every usable page, written as one table
    part per league, season, category and side."""
    pages = read_table(spark, data_dir, "stat_pages")
    return written(st.ingest_stat_pages(pages, _teams(spark, data_dir)), out_dir, "statistics",
                    ("league_code", "season", "category", "side"))


def stat_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of every expected statistics source of each league-season."""
    pages = read_table(spark, data_dir, "stat_pages").select(
        "page_id", "league_code", "season", "category", "side", "fetched_at", "http_status", "html")
    return st.ingest_audit(pages)


def ingest_schedule_pages(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Games listed on the latest usable schedule page of each league-season."""
    return written(listed_games(spark, data_dir), out_dir, "games", ("league_code", "season"))


def listed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games listed on the latest usable schedule page, not written."""
    pages = read_table(spark, data_dir, "schedule_pages")
    return sch.schedule_games(sch.parsed_schedule_pages(pages), _teams(spark, data_dir))


def last_section_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks listed in more than one section of a page and the section kept."""
    pages = read_table(spark, data_dir, "schedule_pages")
    parsed = sch.parsed_schedule_pages(pages)
    return sch.repeated_weeks(sch.sections(parsed), sch.game_rows(parsed))


def training_scores(spark: SparkSession, data_dir: str, final_week: int = 14,
                    out_dir: str | None = None) -> DataFrame:
    """Played games of the training weeks, with points."""
    return written(sch.training_games(listed_games(spark, data_dir), final_week), out_dir, "training_scores")


def upcoming_games(spark: SparkSession, data_dir: str, first_week: int = 15,
                   out_dir: str | None = None) -> DataFrame:
    """Games from the first week after training on, to be scored."""
    return written(sch.upcoming_games(listed_games(spark, data_dir), first_week), out_dir, "upcoming_games")


def played_upcoming_scores(spark: SparkSession, data_dir: str, as_of: str = "2026-12-22",
                           first_week: int = 15, out_dir: str | None = None) -> DataFrame:
    """Later-week games played by the day before ``as_of``, with points."""
    return written(sch.played_later_games(listed_games(spark, data_dir), as_of, first_week), out_dir,
                    "played_upcoming_scores")


def latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean cells of the latest fetch of every statistics source."""
    pages = read_table(spark, data_dir, "stat_pages")
    cells = st.stat_cells(st.parsed_stat_pages(pages), _teams(spark, data_dir))
    return st.latest_fetch_cells(cells)


def build_team_profiles(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Long team profile per league-season from the latest fetch of every source."""
    prof = st.team_profiles(latest_cells(spark, data_dir))
    return written(prof.select("league_code", "season", "team", "feature", "value"), out_dir, "profiles",
                    ("league_code", "season"))


def _profile_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = st.team_rows(st.parsed_stat_pages(read_table(spark, data_dir, "stat_pages")), _teams(spark, data_dir))
    return st.row_profiles(st.latest_fetch_cells(materialize(rows)))


def build_matchups(spark: SparkSession, data_dir: str, final_week: int = 14,
                   out_dir: str | None = None) -> DataFrame:
    """Training games with home-minus-visitor feature differences and the label."""
    games = sch.training_games(listed_games(spark, data_dir), final_week)
    out = GAME_KEY + ["week", "date_text", "home", "visitor"]
    return written(build_features(games, _profile_maps(spark, data_dir), ["league_code", "season"], out, label=True),
                    out_dir, "training_features")


def build_scoring_features(spark: SparkSession, data_dir: str, first_week: int = 15,
                           out_dir: str | None = None) -> DataFrame:
    """Upcoming games with the same feature differences, without a label."""
    games = sch.upcoming_games(listed_games(spark, data_dir), first_week)
    out = GAME_KEY + ["week", "date_text", "home", "visitor"]
    return written(build_features(games, _profile_maps(spark, data_dir), ["league_code", "season"], out, label=False),
                    out_dir, "scoring_features")


def fill_profile_gaps(spark: SparkSession, data_dir: str, final_week: int = 14, first_week: int = 15,
                      out_dir: str | None = None) -> DataFrame:
    """Team profiles without gaps, and where each value comes from.

    Rows that name no team of the dictionary are left out.  Writes the filled
    profiles, the training and scoring features built from them, and how many
    training games were complete before and after.  Features without any
    number are in the profiles (as null), but not in the games.
    """
    out_dir = out_dir or scratch_path(spark, "filled")
    cells = read_marked_lengths(latest_cells(spark, data_dir))
    known = _teams(spark, data_dir).select("league_code", F.col("name").alias("team"))
    own = materialize(st.team_profiles(cells).join(known, ["league_code", "team"], "left_semi"))
    filled = written(fill_gaps(own), out_dir, "filled_profiles")

    games = materialize(listed_games(spark, data_dir))
    columns = GAME_KEY + ["week", "date_text", "home", "visitor"]
    usable = filled.where(F.col("value").isNotNull())
    before, after = (materialize(st.profile_maps(p)) for p in (
        usable.withColumn("value", F.when(F.col("source") == "own", F.col("value"))), usable))
    training = sch.training_games(games, final_week)
    features = written(build_features(training, after, ["league_code", "season"], columns, True), out_dir, "training_features")
    written(build_features(sch.upcoming_games(games, first_week), after, ["league_code", "season"], columns, False),
            out_dir, "scoring_features")
    unfilled = build_features(training, before, ["league_code", "season"], columns, True)
    report = [rows.agg(F.lit(profiles).alias("profiles"), F.count("*").alias("complete_games"))
              for profiles, rows in (("own", complete_rows(unfilled)), ("filled", complete_rows(features)))]
    written(report[0].unionByName(report[1]), out_dir, "complete_games")
    return filled


def stat_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each team statistic between consecutive fetches of a source."""
    pages = read_table(spark, data_dir, "stat_pages")
    cells = st.stat_cells(st.parsed_stat_pages(pages), _teams(spark, data_dir))
    return st.snapshot_changes(cells)


def matchup_tables(spark: SparkSession, data_dir: str, final_week: int = 14,
                   first_week: int = 15) -> tuple[DataFrame, DataFrame]:
    """Training matchups (with label) and upcoming matchups from one parse
    of the pages and one profile table, both computed once."""
    games = materialize(listed_games(spark, data_dir))
    maps = materialize(_profile_maps(spark, data_dir))
    out = GAME_KEY + ["week", "date_text", "home", "visitor"]
    train = build_features(sch.training_games(games, final_week), maps, ["league_code", "season"], out, label=True)
    upcoming = build_features(sch.upcoming_games(games, first_week), maps, ["league_code", "season"], out,
                              label=False)
    return train, upcoming
