"""Default parameters of the sensor pipeline.

Every operator takes these as keyword arguments; the values here are only defaults.
"""

from __future__ import annotations

# Calibration applied when the caller gives no table: calibrated = value * multiplier + offset.
# Types not listed (and a null type) pass unchanged.
DEFAULT_CALIBRATION: dict[str, tuple[float, float]] = {
    "temperature": (1.02, -0.3),
    "humidity": (0.99, 0.5),
    "soil_moisture": (1.0, 0.0),
    "light": (1.0, 0.0),
}

# Physical range of a calibrated value, inclusive, used to flag anomalous readings.
# Types not listed have no bounds.
PHYSICAL_RANGES: dict[str, tuple[float, float]] = {
    "temperature": (-40.0, 85.0),
    "humidity": (0.0, 100.0),
    "soil_moisture": (0.0, 100.0),
    "light": (0.0, 200000.0),
}

# Range check on raw values in the quality report, inclusive; other types are not checked.
RAW_VALUE_RANGES: dict[str, tuple[float, float]] = {
    "temperature": (-40.0, 85.0),
    "humidity": (0.0, 100.0),
}

# A raw value beyond this magnitude (or missing) is a gross anomaly in the quality report.
GROSS_ANOMALY_BOUND = 1000.0

# Battery percentage is valid from 0 to 100, inclusive.
BATTERY_RANGE = (0.0, 100.0)

Z_THRESHOLD = 3.0
ROLLING_ROWS = 7
ROLLING_DAYS = 7
INPUT_TIMEZONE = "UTC"
LOCAL_TIMEZONE = "Asia/Kolkata"
TEST_FRACTION = 0.2
SPLIT_SEED = 42
CV_FOLDS = 3

# Columns scaled by the transform, in output order.
SCALED_COLUMNS = ("calibrated_value", "battery_level", "daily_avg", "rolling_7")
