"""Column expressions: missing-value tests, calibration, range flags, parsing and ISO text.

All are built-in Spark SQL expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorlake.config import DEFAULT_CALIBRATION, PHYSICAL_RANGES


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def present(c: str | Column) -> Column:
    """The value, with NaN turned into null, so statistics and null tests skip both."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def is_missing(c: str | Column, numeric: bool = False) -> Column:
    """True when the entry is null, or NaN for a numeric column. Never null."""
    c = _col(c)
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def calibrated_value(
    value: str | Column = "value",
    reading_type: str | Column = "reading_type",
    calibration: Mapping[str, tuple[float, float]] | None = None,
) -> Column:
    """``value * multiplier + offset`` for the reading type; the value itself for other types.

    Types match exactly (case and spaces matter). Null stays null and NaN stays NaN.
    """
    value, reading_type = _col(value), _col(reading_type)
    params = DEFAULT_CALIBRATION if calibration is None else calibration
    expr = None
    for name, (multiplier, offset) in params.items():
        branch = value * F.lit(float(multiplier)) + F.lit(float(offset))
        cond = reading_type == F.lit(name)
        expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
    return value if expr is None else expr.otherwise(value)


def anomaly_flag(
    calibrated: str | Column = "calibrated_value",
    reading_type: str | Column = "reading_type",
    ranges: Mapping[str, tuple[float, float]] | None = None,
) -> Column:
    """True when the calibrated value is null, NaN or outside its type's inclusive range.

    Types without a range are flagged only when missing. Never null.
    """
    cal, reading_type = _col(calibrated), _col(reading_type)
    bounds = PHYSICAL_RANGES if ranges is None else ranges
    expr = F.when(cal.isNull() | F.isnan(cal), F.lit(True))
    for name, (lo, hi) in bounds.items():
        expr = expr.when(reading_type == F.lit(name), ~cal.between(F.lit(float(lo)), F.lit(float(hi))))
    return expr.otherwise(F.lit(False))


def hour_start(ts: str | Column) -> Column:
    """Start of the hour holding a TIMESTAMP_NTZ value, as TIMESTAMP_NTZ, independent of the session zone."""
    ts = _col(ts)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def iso_text(local_ts: str | Column, utc_ts: str | Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss±HHMM`` for a local wall time, the offset being local minus UTC.

    The fraction of a second is dropped, not rounded.
    """
    local_ts, utc_ts = _col(local_ts), _col(utc_ts)
    # Built from the fields of the wall times: formatting and differences of timestamps
    # would go through the session's time zone.
    minutes = (
        F.datediff(local_ts.cast("date"), utc_ts.cast("date")) * 1440
        + (F.hour(local_ts) - F.hour(utc_ts)) * 60
        + F.minute(local_ts)
        - F.minute(utc_ts)
    )
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    offset = F.concat(
        sign,
        F.lpad(F.floor(F.abs(minutes) / 60).cast("int").cast("string"), 2, "0"),
        F.lpad((F.abs(minutes) % 60).cast("string"), 2, "0"),
    )
    text = F.regexp_replace(F.regexp_replace(local_ts.cast("string"), r"\.\d+$", ""), " ", "T")
    return F.concat(text, offset)


# Text timestamp: date, space or T, time, optional 1-6 digit fraction, optional Z or +-HH:MM.
TIMESTAMP_TEXT_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
)
# Decimal number text: optional sign, digits with optional fraction, optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_timestamp_text(text: str | Column) -> Column:
    """Parse strict ISO-like text into a UTC TIMESTAMP_NTZ; null when it does not parse.

    Accepts ``yyyy-MM-dd`` then a space or ``T``, ``HH:mm:ss``, an optional fraction of
    1 to 6 digits and an optional zone ``Z`` or ``±HH:MM``, after trimming spaces. The
    date and time must exist. A zoned time becomes its UTC wall time; an unzoned one is
    taken as UTC.
    """
    t = F.trim(_col(text))
    pat = TIMESTAMP_TEXT_PATTERN

    def part(i: int) -> Column:
        return F.regexp_extract(t, pat, i)

    # Seconds of 60 would roll over into the next minute; they are not a real time.
    matched = t.rlike(pat) & (part(6).cast("int") < 60)
    frac = F.when(part(7) == "", F.lit("0")).otherwise(F.concat(F.lit("0"), part(7)))
    seconds = (part(6).cast("int").cast("decimal(16,6)") + frac.cast("decimal(16,6)")).cast("decimal(16,6)")
    wall = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), part(4).cast("int"), part(5).cast("int"), seconds
    )
    zone = part(8)
    zone_minutes = F.when((zone == "") | (zone == "Z"), F.lit(0)).otherwise(
        F.when(F.substring(zone, 1, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
        * (F.substring(zone, 2, 2).cast("int") * 60 + F.substring(zone, 5, 2).cast("int"))
    )
    zone_ok = (zone == "") | (zone == "Z") | (
        (F.substring(zone, 2, 2).cast("int") <= 18) & (F.substring(zone, 5, 2).cast("int") < 60)
    )
    utc = wall - F.make_dt_interval(F.lit(0), F.lit(0), zone_minutes)
    return F.when(matched & zone_ok, utc)


def parse_decimal_text(text: str | Column) -> tuple[Column, Column]:
    """Parse decimal text into a double; returns ``(value, ok)``.

    Trimmed text that is a decimal number (optional sign, fraction, exponent) parses;
    ``nan`` in any case gives NaN; null or empty text gives null and counts as parsed.
    ``ok`` is false only for present text that does not parse.
    """
    t = F.trim(_col(text))
    empty = t.isNull() | (t == "")
    is_nan = F.lower(t) == "nan"
    is_num = t.rlike(DECIMAL_TEXT_PATTERN)
    value = (
        F.when(empty, F.lit(None).cast("double"))
        .when(is_nan, F.lit(float("nan")))
        .when(is_num, t.try_cast("double"))
    )
    ok = empty | is_nan | is_num
    return value, ok


def epoch_seconds(ts: str | Column) -> Column:
    """Seconds since 1970 of a time without a zone, with their fraction, whatever the session's zone."""
    ts = _col(ts)
    return F.unix_date(F.to_date(ts)) * 86400.0 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.extract(F.lit("SECOND"), ts).cast("double")
