"""Ingestion jobs: CSV delivery lines, the timestamp checkpoint and manifest schema checks."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sensorlake.schema import READING_COLUMNS
from sensorlake.session import work_path
from sensorlake.sources import marks, raw_lines
from sensorlake.sources.manifest import schema_drift
from sensorlake.sources.tables import read_table

log = logging.getLogger(__name__)


def conform_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV delivery lines typed into the reading schema (untypable lines set aside)."""
    return raw_lines.conform_lines(read_table(spark, data_dir, "reading_lines"))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV delivery lines that cannot be typed, with the reason."""
    return raw_lines.quarantine_lines(read_table(spark, data_dir, "reading_lines"))


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """CSV delivery lines whose timestamp text parses, with the parsed UTC timestamp."""
    return raw_lines.parse_line_timestamps(read_table(spark, data_dir, "reading_lines"))


def ingest_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings measured after the stored checkpoint; the advanced checkpoint is stored after them."""
    out = work_path(spark, "since-mark")
    run = marks.load_since_mark(
        read_table(spark, data_dir, "readings"),
        read_table(spark, data_dir, "ingest_marks"),
        stream="readings",
        raw_path=f"{out}/raw",
        marks_path=f"{out}/marks",
    )
    log.info("loaded rows after %s; new mark %s", run.old_mark, run.new_mark)
    return run.rows


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery files whose declared columns differ from the reading schema."""
    return schema_drift(read_table(spark, data_dir, "delivery_files"), READING_COLUMNS)


_TS_RE = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
_NUM_RE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _num(col: str) -> str:
    t = f"trim({col}, ' ')"
    return (f"CASE WHEN {t} IS NULL OR {t} = '' THEN NULL WHEN lower({t}) = 'nan' THEN CAST('NaN' AS DOUBLE) "
            f"WHEN regexp_matches({t}, '{_NUM_RE}') THEN CAST({t} AS DOUBLE) END")


def _num_ok(col: str) -> str:
    t = f"trim({col}, ' ')"
    return f"({t} IS NULL OR {t} = '' OR lower({t}) = 'nan' OR regexp_matches({t}, '{_NUM_RE}'))"


# DuckDB: every line of `reading_lines` with its strictly parsed UTC timestamp `ts`,
# typed numbers and the quarantine reason (null for a good line).
PARSED_LINES_SQL = f"""
WITH l AS (SELECT *, trim("timestamp", ' ') AS t FROM reading_lines),
p AS (SELECT *, coalesce(regexp_matches(t, '{_TS_RE}'), false) AS m,
  regexp_extract(t, '{_TS_RE}', 8) AS z FROM l),
q AS (SELECT *, CASE WHEN m AND TRY_CAST(regexp_extract(t, '{_TS_RE}', 4) AS INT) < 24
                       AND TRY_CAST(regexp_extract(t, '{_TS_RE}', 5) AS INT) < 60
                       AND TRY_CAST(regexp_extract(t, '{_TS_RE}', 6) AS INT) < 60
                       AND (z = '' OR z = 'Z' OR (TRY_CAST(substr(z, 2, 2) AS INT) <= 18
                                                AND TRY_CAST(substr(z, 5, 2) AS INT) < 60))
  THEN TRY_CAST(regexp_extract(t, '{_TS_RE}', 1) || '-' || regexp_extract(t, '{_TS_RE}', 2) || '-'
       || regexp_extract(t, '{_TS_RE}', 3) || ' ' || regexp_extract(t, '{_TS_RE}', 4) || ':'
       || regexp_extract(t, '{_TS_RE}', 5) || ':' || regexp_extract(t, '{_TS_RE}', 6)
       || regexp_extract(t, '{_TS_RE}', 7) AS TIMESTAMP) END AS wall FROM p),
r AS (SELECT *, wall - to_minutes(CASE WHEN z = '' OR z = 'Z' THEN 0
        ELSE (CASE WHEN substr(z, 1, 1) = '-' THEN -1 ELSE 1 END)
             * (CAST(substr(z, 2, 2) AS INT) * 60 + CAST(substr(z, 5, 2) AS INT)) END) AS ts FROM q)
SELECT file_name, line_no, sensor_id, "timestamp" AS ts_text, reading_type, value AS value_text,
  battery_level AS battery_text, ts, {_num('value')} AS value, {_num('battery_level')} AS battery_level,
  coalesce(sensor_id = 'sensor_id', false) AS header,
  CASE WHEN t IS NULL OR t = '' THEN 'missing_timestamp' WHEN ts IS NULL THEN 'bad_timestamp'
       WHEN NOT {_num_ok('value')} THEN 'bad_value' WHEN NOT {_num_ok('battery_level')} THEN 'bad_battery_level'
  END AS reason
FROM r
"""

CONFORMED_LINES_SQL = f"""
SELECT file_name, line_no, sensor_id, ts AS "timestamp", reading_type, value, battery_level
FROM ({PARSED_LINES_SQL}) WHERE NOT header AND reason IS NULL
"""

QUARANTINED_LINES_SQL = f"""
SELECT file_name, line_no, reason, sensor_id, ts_text AS "timestamp", reading_type,
  value_text AS value, battery_text AS battery_level
FROM ({PARSED_LINES_SQL}) WHERE NOT header AND reason IS NOT NULL
"""

PARSED_TIMESTAMPS_SQL = f"""
SELECT file_name, line_no, ts AS "timestamp" FROM ({PARSED_LINES_SQL}) WHERE ts IS NOT NULL
"""

LINE_TYPE_CHECK_SQL = f"""
SELECT count(*) AS total_records, count(*) AS invalid_value_type,
  count(*) FILTER (WHERE ts IS NULL) AS invalid_timestamps FROM ({PARSED_LINES_SQL})
"""

SINCE_MARK_SQL = """
SELECT * FROM readings WHERE "timestamp" > (SELECT mark_ts FROM ingest_marks WHERE stream = 'readings')
"""

SCHEMA_DRIFT_SQL = """
WITH e AS (SELECT ['sensor_id', 'timestamp', 'reading_type', 'value', 'battery_level'] AS want),
d AS (SELECT file_name, file_format,
        list_filter(e.want, lambda x: NOT list_contains(columns, x)) AS missing_columns,
        list_filter(columns, lambda x, i: NOT list_contains(e.want, x) AND list_position(columns, x) = i) AS extra_columns
      FROM delivery_files, e)
SELECT * FROM d WHERE len(missing_columns) > 0 OR len(extra_columns) > 0
"""
