"""Checks on the delivery manifest (one row per uploaded file)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def schema_drift(manifest: DataFrame, expected: Sequence[str], columns: str = "columns") -> DataFrame:
    """Files whose declared columns differ, as a set, from ``expected``.

    ``missing_columns``: expected names not declared, in expected order.
    ``extra_columns``: declared names not expected, in declared order, each once.
    Names compare exactly. Matching files are left out.
    """
    want = F.array(*[F.lit(c) for c in expected])
    declared = F.col(columns)
    missing = F.filter(want, lambda x: ~F.array_contains(declared, x))
    extra = F.array_distinct(F.filter(declared, lambda x: ~F.array_contains(want, x)))
    return (
        manifest.select("file_name", "file_format", missing.alias("missing_columns"), extra.alias("extra_columns"))
        .where((F.size("missing_columns") > 0) | (F.size("extra_columns") > 0))
    )
