"""Row and revenue accounting between raw and cleaned trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabmetrics.functions.formatting import percent_text
from cabmetrics.functions.parsing import nan_to_null
from cabmetrics.functions.ratios import percent_removed


def money_sum(c: Column | str, cents: bool = True) -> Column:
    """Sum of a money column, NULL and NaN skipped, 0 when nothing is summed.

    With ``cents`` the values are summed as DECIMAL(18,2), which is exact and
    independent of partitioning; use it for amounts that are whole cents.
    """
    c = F.col(c) if isinstance(c, str) else c
    if cents:
        total = F.sum(nan_to_null(c.cast("double")).cast("decimal(18,2)")).cast("double")
    else:
        total = F.sum(nan_to_null(c.cast("double")))
    return F.coalesce(total, F.lit(0.0))


def rows_and_revenue(df: DataFrame, fare: str = "fare_amount", cents: bool = True, prefix: str = "") -> DataFrame:
    """One row: row count and fare revenue of ``df``."""
    return df.agg(
        F.count(F.lit(1)).alias(f"{prefix}rows"),
        money_sum(fare, cents).alias(f"{prefix}revenue"),
    )


def quality_impact(raw: DataFrame, clean: DataFrame, fare: str = "fare_amount", cents: bool = True) -> DataFrame:
    """One row comparing raw with clean rows: rows and revenue removed, and shares.

    Gross revenue keeps negative fares, so the revenue impact may be
    negative.  A zero denominator gives a NULL share.
    """
    r = rows_and_revenue(raw, fare, cents, "raw_")
    c = rows_and_revenue(clean, fare, cents, "clean_")
    return impact_columns(side_by_side(r, c))


def side_by_side(*frames: DataFrame) -> DataFrame:
    """Put the columns of several one-row frames into one row.

    The frames are stacked (each row fills only its own columns) and one
    small aggregate takes the single present value of every column, so no
    join is needed.
    """
    stacked = frames[0]
    for f in frames[1:]:
        stacked = stacked.unionByName(f, allowMissingColumns=True)
    columns = [c for f in frames for c in f.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])


def impact_columns(joined: DataFrame) -> DataFrame:
    """From raw_rows/raw_revenue/clean_rows/clean_revenue to the report columns."""
    discarded_pct = percent_removed("raw_rows", "clean_rows")
    return joined.select(
        F.col("raw_rows").cast("bigint").alias("raw_rows"),
        F.col("clean_rows").cast("bigint").alias("clean_rows"),
        (F.col("raw_rows") - F.col("clean_rows")).cast("bigint").alias("discarded_rows"),
        discarded_pct.alias("discarded_pct"),
        percent_text(discarded_pct).alias("discarded_pct_text"),
        F.col("raw_revenue").alias("gross_revenue"),
        F.col("clean_revenue").alias("net_revenue"),
        F.when(
            F.col("raw_revenue") != 0,
            percent_removed("raw_revenue", "clean_revenue"),
        ).alias("revenue_impact_pct"),
    )


def gross_vs_net(impact: DataFrame) -> DataFrame:
    """Two labelled rows, gross and net revenue: the data behind the bar chart."""
    return impact.unpivot([], ["gross_revenue", "net_revenue"], "label", "revenue")
