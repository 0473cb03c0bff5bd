"""Tukey fences from quartiles, exact or approximate.

Exact quartiles are linearly interpolated at position ``p * (n - 1)`` of the
ascending values.  The values are first collapsed to a histogram by a hash
aggregate that combines map-side, so a hot value costs nothing.  A histogram of
at most ``FEW_VALUES`` rows is then read by one ``percentile``.  A larger one, as
of measures that hardly ever repeat, is cut into ranges, of which only those
that hold the quartiles are sorted; no task gathers all values.  Both ways give
the same numbers.

The approximate variant uses ``percentile_approx``: one pass, a mergeable
sketch of fixed size, and a rank error of about n / accuracy.

Fences are fitted with small Spark jobs and then applied as literal
predicates, which keeps the filtering stage free of joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cabmetrics.config import DEFAULT_RULES, CleaningRules
from cabmetrics.functions.parsing import nan_to_null
from cabmetrics.operators.positions import values_at

#: Histogram rows that one task may hold.
FEW_VALUES = 100_000
FENCES = "column string, n bigint, q1 double, q3 double, lower double, upper double"


@dataclass(frozen=True)
class Fences:
    """Quartiles and inclusive Tukey fences of one column."""

    column: str
    n: int
    q1: float | None
    q3: float | None
    lower: float | None
    upper: float | None

    def keeps(self, c: Column | None = None) -> Column:
        """Predicate: value present and inside the inclusive fences."""
        c = F.col(self.column) if c is None else c
        if self.lower is None or self.upper is None:
            return F.lit(False)
        return c.isNotNull() & (c >= F.lit(self.lower)) & (c <= F.lit(self.upper))

    def as_row(self) -> dict:
        return {
            "column": self.column,
            "n": self.n,
            "q1": self.q1,
            "q3": self.q3,
            "lower": self.lower,
            "upper": self.upper,
        }


def _values(df: DataFrame, column: str) -> DataFrame:
    v = nan_to_null(F.col(column).cast("double"))
    return df.select(v.alias("v")).where(F.col("v").isNotNull())


def approx_quartiles(df: DataFrame, column: str, accuracy: int = DEFAULT_RULES.approx_accuracy) -> DataFrame:
    """One row (n, q1, q3); each quartile is a value of the column, in one pass."""
    vals = _values(df, column)
    return vals.agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.25, 0.75], accuracy).alias("q"),
    ).select(
        "n",
        F.col("q")[0].cast("double").alias("q1"),
        F.col("q")[1].cast("double").alias("q3"),
    )


def with_fences(quartiles: DataFrame, factor: float = DEFAULT_RULES.iqr_factor) -> DataFrame:
    """Add inclusive Tukey fences q1 - k*IQR and q3 + k*IQR."""
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumns(
        {
            "lower": F.col("q1") - F.lit(factor) * iqr,
            "upper": F.col("q3") + F.lit(factor) * iqr,
        }
    )


def fences_frame(
    df: DataFrame,
    column: str,
    rules: CleaningRules = DEFAULT_RULES,
    exact: bool = True,
) -> DataFrame:
    """One row (column, n, q1, q3, lower, upper) for ``column`` of ``df``."""
    if exact:
        return df.sparkSession.createDataFrame([fit_fences(df, column, rules).as_row()], FENCES)
    return with_fences(approx_quartiles(df, column, rules.approx_accuracy), rules.iqr_factor).select(
        F.lit(column).alias("column"), "n", "q1", "q3", "lower", "upper"
    )


def fit_fences(
    df: DataFrame,
    column: str,
    rules: CleaningRules = DEFAULT_RULES,
    exact: bool = True,
) -> Fences:
    """Compute the fences of ``column``."""
    if exact:
        return fit_fence_chain(df, (column,), rules)[0]
    return Fences(**fences_frame(df, column, rules, exact).first().asDict())


def filter_iqr(
    df: DataFrame,
    column: str,
    rules: CleaningRules = DEFAULT_RULES,
    exact: bool = True,
) -> tuple[DataFrame, Fences]:
    """Keep rows whose ``column`` is present and inside its own fences."""
    fences = fit_fences(df, column, rules, exact)
    return df.where(fences.keeps()), fences


def few_values(hist: DataFrame) -> bool:
    """True if one task can hold the histogram."""
    return hist.count() <= FEW_VALUES


def fences_from_histogram(
    hist: DataFrame,
    column: str,
    rules: CleaningRules,
    few: bool,
    where: Column | None = None,
    extra: tuple[Column, ...] = (),
) -> tuple[Fences, Row]:
    """Exact fences of ``column`` from a histogram with a count column ``__w``.

    ``few`` says that one task can hold the histogram.  ``where`` restricts the
    rows the fences are fitted on, and ``extra`` aggregates over all of them
    are returned in the row.
    """
    cond = F.col(column).isNotNull() if where is None else (where & F.col(column).isNotNull())
    if not few:
        n, (q1, q3) = values_at(hist.where(cond), column, "__w", (0.25, 0.75))
        quartiles = hist.agg(F.lit(n).cast("bigint").alias("n"), F.array(F.lit(q1), F.lit(q3)).cast("array<double>").alias("q"), *extra)
    else:
        # percentile with a weight accepts a value on several histogram rows.
        weight = F.when(cond, F.col("__w"))
        quartiles = hist.agg(
            F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("n"),
            F.percentile(F.when(cond, F.col(column)), F.array(F.lit(0.25), F.lit(0.75)), F.coalesce(weight, F.lit(1))).alias("q"),
            *extra,
        )
    row = with_fences(quartiles.select("*", F.col("q")[0].alias("q1"), F.col("q")[1].alias("q3")), rules.iqr_factor).first()
    return Fences(column, int(row["n"]), row["q1"], row["q3"], row["lower"], row["upper"]), row


def fit_counted_fences(
    hist: DataFrame,
    columns: tuple[str, ...],
    rules: CleaningRules = DEFAULT_RULES,
) -> list[Fences]:
    """Chained exact fences from a histogram of value combinations with counts ``__w``.

    Each fence is fitted on the histogram rows that pass the fences before
    it, which equals fitting it on the surviving rows themselves.
    """
    fitted: list[Fences] = []
    remaining, few = hist, few_values(hist)
    for column in columns:
        fences, _ = fences_from_histogram(remaining, column, rules, few)
        fitted.append(fences)
        remaining = remaining.where(fences.keeps(F.col(column)))
    return fitted


def fit_fence_chain(
    df: DataFrame,
    columns: tuple[str, ...],
    rules: CleaningRules = DEFAULT_RULES,
) -> list[Fences]:
    """Exact chained fences (each fitted on the survivors of the previous) in one scan of ``df``.

    ``df`` is collapsed once into a histogram of its distinct value
    combinations with their counts (a distributed aggregate that combines
    map-side); every fence is then fitted on that small histogram, filtered
    by the fences before it.  The result equals fitting each column on the
    filtered rows, without reading the rows again.
    """
    values = df.select(*[nan_to_null(F.col(c).cast("double")).alias(c) for c in columns])
    hist = values.groupBy(*columns).agg(F.count(F.lit(1)).alias("__w")).persist()
    try:
        return fit_counted_fences(hist, columns, rules)
    finally:
        hist.unpersist()


def filter_iqr_chain(
    df: DataFrame,
    columns: tuple[str, ...],
    rules: CleaningRules = DEFAULT_RULES,
    exact: bool = True,
) -> tuple[DataFrame, list[Fences]]:
    """Apply ``filter_iqr`` column after column; each pass sees the survivors of the last."""
    fitted = []
    for column in columns:
        df, fences = filter_iqr(df, column, rules, exact)
        fitted.append(fences)
    return df, fitted
