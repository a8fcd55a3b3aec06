"""Structured Streaming upkeep: current rows, live forecasts and request answers.

Every stream reads a folder of Parquet files as they land and writes
through ``foreachBatch`` into a ledger-committed table, using the
micro-batch id as the unit. Spark replays a batch with the same id after
a restart from the checkpoint, and the ledger skips a unit that was
already committed, so a stop and restart neither loses nor repeats a row.

No stream uses a watermark: late rows are applied whenever they arrive.
Request streams drop repeated request ids with streaming deduplication,
whose state keeps every id seen (no time cutoff) in the state store,
partitioned across the cluster like any other shuffle.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pitchlens.functions.columns import normalise_route, parse_player_ref
from pitchlens.operators.current import bind_columns
from pitchlens.operators.features import forecast_inputs, impute_scoring
from pitchlens.operators.players import POTENTIAL_CARD_COLUMNS
from pitchlens.plans import tables
from pitchlens.schema import (
    PLAYER_SEASONS_SCHEMA,
    ROUTE_POTENTIAL,
    ROUTE_SIMILAR,
    SCORE_SEASON,
    SCOUT_REQUESTS_SCHEMA,
)

# Hash buckets that the live forecast table is stored in when its changes are compacted.
FORECAST_BUCKETS = 16
# Micro-batches whose changes wait beside a table before a stream stores it whole again.
COMPACT_AFTER = 100


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str) -> StreamingQuery:
    writer = stream.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _landing_files(spark: SparkSession, source: str, schema: StructType, max_files: int | None) -> DataFrame:
    """Rows of the Parquet files that land in ``source``; ``max_files`` bounds a batch, None takes all that wait."""
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", max_files) if max_files else reader).parquet(source)


def player_rows_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Raw player rows as they land in ``source``."""
    return _landing_files(spark, source, PLAYER_SEASONS_SCHEMA, max_files)


def request_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """Request-log rows as they land, each request id once (no time cutoff)."""
    raw = _landing_files(spark, source, SCOUT_REQUESTS_SCHEMA, max_files)
    return (raw.dropDuplicates(["request_id"])
            .select("request_id", "received_at", normalise_route("route").alias("route"),
                    parse_player_ref("player_ref").alias("player_id")))


def start_player_updates(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                         available_now: bool = True, compact_after: int = COMPACT_AFTER) -> StreamingQuery:
    """Keep the current player-season table up to date from landing raw rows.

    A micro-batch writes its own rows; after every ``compact_after`` of them the table is stored whole.
    """
    def apply(batch: DataFrame, batch_id: int) -> None:
        tables.merge_player_updates(batch, table_root, f"batch-{batch_id}")
        tables.compact_player_table(batch.sparkSession, table_root, compact_after)
    return _start(player_rows_stream(spark, source), apply, checkpoint, available_now, "player_updates")


def start_forecast_scoring(spark: SparkSession, source: str, model: PipelineModel, table_root: str,
                           checkpoint: str, season: int = SCORE_SEASON,
                           available_now: bool = True, compact_after: int = COMPACT_AFTER) -> StreamingQuery:
    """Score landing season rows with a fixed model; ``live_forecasts`` reads each player's newest forecast."""
    rows = player_rows_stream(spark, source).filter(F.col("fifa_version") == season)

    def apply(batch: DataFrame, batch_id: int) -> None:
        typed = impute_scoring(forecast_inputs(bind_columns(batch), keep=["fifa_update"]))
        scored = (model.transform(typed)
                  .select("player_id", "fifa_update", F.col("prediction").cast("double"),
                          F.pmod(F.xxhash64("player_id"), F.lit(FORECAST_BUCKETS)).cast("int").alias("bucket")))
        tables.upsert_latest(scored, table_root, f"batch-{batch_id}", ["player_id"], "fifa_update")
        tables.compact_latest(batch.sparkSession, table_root, ["player_id"], "fifa_update", "bucket", compact_after)
    return _start(rows, apply, checkpoint, available_now, "forecast_scoring")


def live_forecasts(spark: SparkSession, table_root: str) -> DataFrame | None:
    """The forecast of each player's newest scored update: player_id, fifa_update, prediction."""
    rows = tables.read_latest(spark, table_root, ["player_id"], "fifa_update")
    return None if rows is None else rows.select("player_id", "fifa_update", "prediction")


def start_potential_answers(spark: SparkSession, source: str, pages: DataFrame, answers_root: str,
                            rejects_root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Answer potential-page requests as they arrive; invalid or unknown ones go to the rejects."""
    reqs = request_stream(spark, source).filter(F.col("route") == ROUTE_POTENTIAL)

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        answers = (batch.select("request_id", "player_id").join(pages, "player_id")
                   .select("request_id", *POTENTIAL_CARD_COLUMNS))
        rejects = batch.join(answers.select("request_id"), "request_id", "left_anti")
        tables.append_once(rejects, rejects_root, f"batch-{batch_id}")
        tables.append_once(answers, answers_root, f"batch-{batch_id}")
        batch.unpersist()
    return _start(reqs, apply, checkpoint, available_now, "potential_answers")


def start_similar_answers(spark: SparkSession, source: str, lists: DataFrame, answers_root: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Answer similar-player requests from stored nearest lists (read, never recomputed)."""
    reqs = request_stream(spark, source).filter(F.col("route") == ROUTE_SIMILAR)

    def apply(batch: DataFrame, batch_id: int) -> None:
        answers = (batch.select("request_id", F.col("player_id").alias("target_id"))
                   .join(lists, "target_id")
                   .select("request_id", "target_id", "rank", "player_id", "distance"))
        tables.append_once(answers, answers_root, f"batch-{batch_id}")
    return _start(reqs, apply, checkpoint, available_now, "similar_answers")
