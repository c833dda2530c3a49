"""Loading by timestamp checkpoint: rows measured after a stored mark, then a new mark.

Each attempt writes its rows to a folder of its own. The new mark is computed from the rows
as written and stored with the name of that folder, as a new version of the marks table,
only after the write has finished. A failure in between leaves the old mark current, the
next run loads the same rows again, and ``read_loaded`` passes over the folder left behind. Rows measured at or before the mark but delivered
later are not loaded; file-based ingestion covers them.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.schema import TIMESTAMP
from sensorlake.session import finished_versions, latest_version, version_name


@dataclass
class MarkRun:
    rows: DataFrame
    old_mark: datetime | None
    new_mark: datetime | None


def load_since_mark(
    rows: DataFrame,
    marks: DataFrame,
    stream: str,
    raw_path: str,
    marks_path: str,
    ts: str = TIMESTAMP,
) -> MarkRun:
    """Write rows with ``ts`` later than the mark of ``stream`` to ``raw_path``, then store new marks.

    ``marks`` has one row per stream (``stream``, ``mark_ts``); the stored table keeps
    the other streams' marks unchanged. Returns the loaded rows as read back.
    """
    spark = rows.sparkSession
    found = marks.where(F.col("stream") == stream).select("mark_ts").first()
    old = found["mark_ts"] if found else None
    batch = rows.where(F.col(ts).isNotNull())
    if old is not None:
        batch = batch.where(F.col(ts) > F.lit(old.isoformat(sep=" ")).cast("timestamp_ntz"))
    attempt = version_name()
    path = f"{raw_path}/attempt={attempt}"
    batch.write.parquet(path)
    loaded = spark.read.schema(rows.schema).parquet(path)
    newest = loaded.agg(F.max(ts)).first()[0]
    new = newest if newest is not None else old
    updated = marks.where(F.col("stream") != stream).select("stream", "mark_ts").unionByName(
        spark.createDataFrame([(stream, new)], "stream string, mark_ts timestamp_ntz")
    )
    updated = updated.withColumn("attempt", F.when(F.col("stream") == stream, F.lit(attempt)))
    updated.coalesce(1).write.parquet(f"{marks_path.rstrip('/')}/version={version_name()}")
    return MarkRun(loaded, old, new)


def read_marks(spark, marks_path: str) -> DataFrame:
    """The newest stored marks table under ``marks_path``."""
    current = latest_version(spark, marks_path)
    if current is None:
        raise FileNotFoundError(f"no marks stored under {marks_path}")
    return spark.read.parquet(current)


def read_loaded(spark, raw_path: str, marks_path: str) -> DataFrame:
    """All rows under ``raw_path`` that runs loaded whose mark was stored completely."""
    done = spark.read.parquet(*finished_versions(spark, marks_path)).where("attempt IS NOT NULL").select("attempt").distinct()
    rows = spark.read.parquet(raw_path)
    return rows.join(done, rows["attempt"].cast("string") == done["attempt"], "left_semi").drop("attempt")
