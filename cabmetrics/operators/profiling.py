"""Per-column counts of present and missing values, in one aggregate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions.parsing import nan_to_null


def _present(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType.typeName()
    c = F.col(f"`{name}`")
    return nan_to_null(c) if dtype in ("double", "float") else c


def profile_present(df: DataFrame) -> DataFrame:
    """One row per column: values present (NaN is missing, empty text is present)."""
    counts = df.agg(*[F.count(_present(df, c)).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "present")


def profile_missing(df: DataFrame) -> DataFrame:
    """One row per column: values missing (NULL or NaN)."""
    counts = df.agg(*[F.count_if(_present(df, c).isNull()).alias(c) for c in df.columns])
    return counts.unpivot([], df.columns, "column_name", "missing")
