"""Ready-to-run queries over a data folder.

Each function takes a SparkSession and the folder holding the Parquet
tables (``player_seasons``, ``scout_requests``, ``clubs``,
``nationalities``) and returns a lazy DataFrame. Parameters default to the
seasons and thresholds of the scouting application: season 22 trains the
forecast, season 23 is scored and searched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlens.operators import clubs as club_views
from pitchlens.operators import (current, evaluation, features, forecast, lookups, names, players, quality,
                                 replacements, seasons)
from pitchlens.models import forest
from pitchlens.plans import forecast_job, forest_choice
from pitchlens.plans import pages as plan_pages
from pitchlens.plans import tables as plan_tables
from pitchlens.schema import FORECAST_FEATURES, PROFILE_COLUMNS, SCORE_SEASON, STYLE_RATINGS, TRAIN_SEASON
from pitchlens.session import stable, work_dir
from pitchlens.sources import tables


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.player_seasons(spark, data_dir)


def _season(spark: SparkSession, data_dir: str, season: int = SCORE_SEASON) -> DataFrame:
    return current.season_snapshot(_raw(spark, data_dir), season)


# --- current rows -----------------------------------------------------------------

def season_snapshot(spark: SparkSession, data_dir: str, season: int = SCORE_SEASON) -> DataFrame:
    """Each player's current row in one season, raw values, narrow view."""
    return _season(spark, data_dir, season).select(*PROFILE_COLUMNS)


def current_player_seasons(spark: SparkSession, data_dir: str, table_root: str | None = None) -> DataFrame:
    """Store one current row per player and season (all columns, by season); return its narrow view."""
    root = table_root or work_dir(spark, "current_player_seasons")
    stored = plan_tables.store_current_player_seasons(_raw(spark, data_dir), root)
    return stored.select(*PROFILE_COLUMNS)


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct delivered row once, narrow view."""
    return current.distinct_rows(_raw(spark, data_dir))


# --- player views -----------------------------------------------------------------

def split_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-23 players' position lists as ordered token arrays."""
    return players.split_positions(_season(spark, data_dir))


def player_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per season-23 player and distinct position token, with its listed ordinal."""
    return players.player_positions(_season(spark, data_dir))


def players_at_position(spark: SparkSession, data_dir: str, position: str = "LW") -> DataFrame:
    """Season-23 rows of the players listing ``position`` as an exact token."""
    return players.players_at_position(_season(spark, data_dir), position).select(*PROFILE_COLUMNS)


def similarity_card(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nine-column similar-player card of every season-23 player, money parsed."""
    return players.similarity_card(_season(spark, data_dir))


def drop_admin_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-23 rows without the season and administrative club and nation columns."""
    return players.drop_admin_columns(_season(spark, data_dir))


def position_cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-23 cohort size of each of the fifteen positions and its cluster count, n // 10."""
    return players.position_cohort_sizes(_season(spark, data_dir))


# --- seasons ----------------------------------------------------------------------

def retained_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-22 current rows of players who also appear in season 23."""
    return seasons.retained_players(_raw(spark, data_dir)).select(*PROFILE_COLUMNS)


def next_season_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-23 league level of every player also present in season 22 (NULL kept)."""
    return seasons.next_season_outcome(_raw(spark, data_dir))


def next_season_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every player-season labelled with the player's league level one season later."""
    return seasons.next_season_label(_raw(spark, data_dir))


def rating_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of overall rating and potential from each season to the next."""
    return seasons.rating_progression(_raw(spark, data_dir))


def league_transition_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players moving between league levels from each season to the next."""
    return seasons.league_transition_matrix(_raw(spark, data_dir))


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players whose listed positions change between consecutive seasons: tokens gained and lost."""
    return seasons.position_changes(_raw(spark, data_dir))


# --- features ---------------------------------------------------------------------

def typed_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast inputs of every current row: the seven features as double, nothing imputed."""
    return features.typed_features(_raw(spark, data_dir))


def impute_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed forecast inputs filled as training does: level 0, other features 6."""
    return features.impute_training(features.typed_features(_raw(spark, data_dir)))


def impute_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed forecast inputs filled as scoring does: every feature 0."""
    return features.impute_scoring(features.typed_features(_raw(spark, data_dir)))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast's training rows: season-22 players also in season 23, typed and imputed."""
    return features.training_set(_raw(spark, data_dir))


def forecast_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven training features of each training player as one ordered array."""
    return features.forecast_vector(features.training_set(_raw(spark, data_dir)))


def style_vector(spark: SparkSession, data_dir: str, missing: str = "zero") -> DataFrame:
    """The 40 skill ratings of each season-23 player as one ordered array."""
    return features.style_vector(_season(spark, data_dir), missing)


def index_positions(spark: SparkSession, data_dir: str, season: int = TRAIN_SEASON) -> DataFrame:
    """Position strings indexed by frequency: training rows for season 22, else that season."""
    raw = _raw(spark, data_dir)
    rows = features.training_set(raw) if season == TRAIN_SEASON else current.season_snapshot(raw, season)
    return features.index_positions(rows)


# --- summaries --------------------------------------------------------------------

def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each forecast feature over the training rows."""
    return evaluation.describe_columns(features.training_set(_raw(spark, data_dir)))


def describe_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of each forecast feature per season, nothing imputed."""
    return evaluation.describe_by_season(features.typed_features(_raw(spark, data_dir)), FORECAST_FEATURES)


# --- data quality -----------------------------------------------------------------

def validate_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing-row count of each data-quality rule over the raw rows."""
    return quality.validate_player_seasons(
        _raw(spark, data_dir), tables.clubs(spark, data_dir), tables.nationalities(spark, data_dir))


def quarantine_bad_rows(spark: SparkSession, data_dir: str, table_root: str | None = None,
                        quarantine_root: str | None = None) -> DataFrame:
    """Set aside rows breaking a rule and load the clean ones; return each set-aside row's reasons."""
    _, quarantined = plan_tables.load_clean_rows(
        _raw(spark, data_dir), tables.clubs(spark, data_dir), tables.nationalities(spark, data_dir),
        table_root or work_dir(spark, "clean_player_rows"), quarantine_root or work_dir(spark, "quarantine"))
    return quarantined.select("player_id", "fifa_version", "fifa_update", "reasons")


def renamed_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players listed under more than one short name across seasons."""
    return quality.renamed_players(_raw(spark, data_dir))


def update_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-seasons with several ratings updates: first and last date and overall."""
    return quality.update_conflicts(_raw(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Per season: rows, rows landing more than ``days`` late, and the largest delay."""
    return quality.late_arrivals(_raw(spark, data_dir), days)


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of overall per season and position."""
    return quality.approx_rating_quantiles(current.latest_rows(_raw(spark, data_dir)))


def cohort_style_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each skill rating over each season-23 position cohort."""
    return quality.cohort_style_profiles(_season(spark, data_dir))


# --- request log ------------------------------------------------------------------




# --- nearest players --------------------------------------------------------------


# --- forecast ---------------------------------------------------------------------

def fit_forecast(spark: SparkSession, data_dir: str, seed: int = forest.DEFAULT_SEED,
                 model_path: str | None = None) -> DataFrame:
    """Fit the 10-tree forest, keep the model for scoring, report num_trees, n_rows and the two RMSEs."""
    model, rows = forecast_job.fit(_raw(spark, data_dir), "same_season", TRAIN_SEASON, seed)
    model.write().save(model_path or work_dir(spark, "forecast_model"))
    return forest.fit_report(model, rows)


def score_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predictions for the training rows and every season-23 player."""
    return forecast_job.score_forecast(_raw(spark, data_dir))


def forecast_potential(spark: SparkSession, data_dir: str, output_path: str | None = None,
                       metrics_path: str | None = None) -> DataFrame:
    """The batch forecast job: train, store the fit reports, score season 23, export the report as one CSV."""
    run = forecast_job.run_forecast(_raw(spark, data_dir),
                                    output_path=output_path or work_dir(spark, "forecast_report"),
                                    metrics_path=metrics_path or work_dir(spark, "forecast_metrics"))
    return run.report


def forecast_next_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season-24 level forecast for every season-23 player, trained on season 22 -> 23."""
    return forecast_job.forecast_next_season(_raw(spark, data_dir))


def evaluate_next_season_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-season forecast trained on 21 -> 22 and evaluated on the held-out 22 -> 23."""
    return forecast_job.evaluate_next_season(_raw(spark, data_dir))


# --- style clusters ---------------------------------------------------------------


# --- stored tables ----------------------------------------------------------------

def ingest_player_seasons(spark: SparkSession, data_dir: str, table_root: str | None = None,
                          quarantine_root: str | None = None) -> DataFrame:
    """Load the delivered player rows into the stored player table (narrow view of the result)."""
    table_root = table_root or work_dir(spark, "player_table")
    quarantine_root = quarantine_root or work_dir(spark, "player_quarantine")
    stored = plan_tables.ingest_player_seasons(_raw(spark, data_dir), table_root, quarantine_root)
    return stored.select(*PROFILE_COLUMNS)


# --- club and forecast views ------------------------------------------------------

def club_squad_profiles(spark: SparkSession, data_dir: str, season: int = SCORE_SEASON) -> DataFrame:
    """Per club of a season: squad size, mean overall, age and value, goalkeepers, league and level."""
    return club_views.club_squad_profiles(_season(spark, data_dir, season), tables.clubs(spark, data_dir))


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predicted level of the forest on its training rows: share reaching a top league next season."""
    return forecast_job.forecast_calibration(_raw(spark, data_dir))


def club_development_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per club, how much its players improved by the next season, beside what their ages lead one to expect."""
    return club_views.club_development_record(_raw(spark, data_dir), tables.clubs(spark, data_dir))


def select_forecast_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Errors of several forests on held-out seasons beside a simple baseline; the best one is saved for scoring."""
    return forest_choice.select_forecast_model(_raw(spark, data_dir), model_path or work_dir(spark, "next_season_forest"))


# --- search page ------------------------------------------------------------------

def lookups_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The player row known at the moment of each logged lookup, and whether a newer one was already out."""
    return lookups.lookups_as_of(tables.scout_requests(spark, data_dir), _raw(spark, data_dir))


def players_searched_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each requested player, the players that the same sessions looked up."""
    return lookups.players_searched_together(tables.scout_requests(spark, data_dir), _raw(spark, data_dir))


def player_name_index(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Store the index that finds player ids by the words of a typed name, sorted by word, and return it."""
    index = names.player_name_index(_raw(spark, data_dir))
    return tables.write_for_lookup(index, path or work_dir(spark, "player_name_index"), "word")


def publish_scouting_pages(spark: SparkSession, data_dir: str, pages_root: str | None = None) -> DataFrame:
    """Publish the table behind both pages: each player's card, potential forecast and most similar players."""
    return plan_pages.publish_scouting_pages(_raw(spark, data_dir), pages_root or work_dir(spark, "scouting_pages"))


def contract_replacements(spark: SparkSession, data_dir: str, year: int = replacements.CONTRACT_YEAR) -> DataFrame:
    """Affordable players elsewhere who are most like each club player whose contract runs out by ``year``."""
    return replacements.contract_replacements(_season(spark, data_dir), year)
