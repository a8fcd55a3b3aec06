"""Idempotent stored tables: fresh folders published through a commit ledger.

Plain Parquet folders have no transactions: a job that stops part-way
leaves a partial folder, and a rerun that appends duplicates rows. Here
every write goes to a new folder under the table root, and becomes part
of the table only when one row naming it is appended to the table's
ledger (``<root>/_ledger``). Readers use committed folders only, so:

* a stopped write is never seen, and a rerun simply writes again;
* a batch already in the ledger is skipped, so re-applying it is a no-op;
* nothing is ever deleted: superseded folders stay until an operator
  removes them under their own retention rules.

Each ledger entry names a ``unit`` (a batch or run id), a ``part`` and the
folder holding that part. An entry without a part holds the whole table
and replaces everything committed before it; parts committed later add to
it. For a part, the entry with the highest sequence number is current.

The ledger assumes one writer per table at a time.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LEDGER = "_ledger"
# Part name of the row every commit writes, so a unit with no data is still recorded.
UNIT_MARKER = "__unit__"
LEDGER_SCHEMA = "unit string, seq bigint, part string, path string, committed_at timestamp"


def ledger(spark: SparkSession, root: str) -> DataFrame:
    """All committed entries of a table (empty when nothing was committed yet)."""
    try:
        return spark.read.schema(LEDGER_SCHEMA).parquet(posixpath.join(root, LEDGER))
    except AnalysisException:
        return spark.createDataFrame([], LEDGER_SCHEMA)


def is_committed(spark: SparkSession, root: str, unit: str) -> bool:
    """True when ``unit`` already has a ledger entry."""
    return ledger(spark, root).filter(F.col("unit") == unit).limit(1).count() > 0


def new_folder(root: str, unit: str) -> str:
    """A fresh folder for one write attempt of ``unit``."""
    safe = "".join(ch if ch.isalnum() or ch in "-_." else "_" for ch in unit)
    return posixpath.join(root, "data", f"{safe}-{uuid.uuid4().hex}")


def commit(spark: SparkSession, root: str, unit: str, parts: dict[str | None, str]) -> None:
    """Publish the folders of ``unit`` (one per part) by appending ledger rows."""
    current = ledger(spark, root).agg(F.max("seq")).first()[0]
    seq = (current or 0) + 1
    rows = [(unit, seq, UNIT_MARKER, "")] + [(unit, seq, part, path) for part, path in parts.items()]
    entries = spark.createDataFrame(rows, "unit string, seq bigint, part string, path string") \
        .withColumn("committed_at", F.current_timestamp())
    entries.coalesce(1).write.mode("append").parquet(posixpath.join(root, LEDGER))


def current_paths(spark: SparkSession, root: str) -> dict[str | None, str]:
    """The current folder of every part: the newest whole table, under None, and the parts committed after it."""
    entries = ledger(spark, root).filter(F.col("part").isNull() | (F.col("part") != UNIT_MARKER))
    latest = entries.groupBy("part").agg(F.max("seq").alias("seq"), F.max_by("path", "seq").alias("path")).collect()
    whole = max((r["seq"] for r in latest if r["part"] is None), default=0)
    return {r["part"]: r["path"] for r in latest if r["seq"] >= whole}


def read_folders(spark: SparkSession, paths: dict[str | None, str]) -> DataFrame | None:
    """The rows of some current folders; None when there are none.

    The whole table may be partitioned by a column. The parts are not, so one
    scan reads all of them however many there are.
    """
    parts = sorted(path for part, path in paths.items() if part is not None)
    frames = [spark.read.parquet(paths[None])] if None in paths else []
    if parts:
        frames.append(spark.read.parquet(*parts))
    if not frames:
        return None
    return frames[0] if len(frames) == 1 else frames[0].unionByName(frames[1])


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    """The table as committed; None when nothing was committed yet."""
    return read_folders(spark, current_paths(spark, root))
