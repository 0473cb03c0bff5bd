"""Trips that come from, or go to, places other than a folder of Parquet tables.

* layers built from named tables and saved as named tables
* CSV exports whose times follow a layout the caller states
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabmetrics.config import DEFAULT_RULES, CleaningRules
from cabmetrics.functions.parsing import ascii_int_id, timestamp_in_layout
from cabmetrics.operators.quality import money_sum
from cabmetrics.plans import layers as L
from cabmetrics.plans.context import NamedTableContext
from cabmetrics.plans.output import persist_table
from cabmetrics.workspace import run_folder


class TableInUse(ValueError):
    """A layer would replace a table whose files belong to the catalog."""


def save_named(df: DataFrame, name: str, path: str) -> DataFrame:
    """Save ``df`` as table ``name`` with its files in the new folder ``path``, and read it back.

    The name then points to the new files; those of an earlier run stay where
    they are.  A managed table of that name is refused, because replacing it
    would delete its files.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "MANAGED":
        raise TableInUse(f"{name} is a managed table; drop it or choose another name")
    df.write.format("parquet").mode("overwrite").option("path", path).saveAsTable(name)
    return spark.table(name)


def save_layers(
    spark: SparkSession,
    trips_table: str,
    zones_table: str,
    prefix: str = "",
    rules: CleaningRules = DEFAULT_RULES,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the raw, trusted and refined layers from named tables and save them as ``<prefix>raw`` and so on.

    Returns one row per saved table: its rows, number of columns and fare
    revenue.  A table name that does not exist is an error.
    """
    ctx = NamedTableContext(spark, trips_table, zones_table, rules)
    folder = run_folder(spark, "named_layers", output_dir)
    raw = save_named(ctx.raw, f"{prefix}raw", f"{folder}/raw")
    trusted = save_named(ctx.trusted, f"{prefix}trusted", f"{folder}/trusted")
    refined = save_named(L.refine(trusted, rules), f"{prefix}refined", f"{folder}/refined")
    summaries = [
        saved.agg(F.count(F.lit(1)).alias("rows"), money_sum("fare_amount").alias("fare_revenue")).select(
            F.lit(layer).alias("layer"), "rows", F.lit(len(saved.columns)).alias("column_count"), "fare_revenue"
        )
        for layer, saved in (("raw", raw), ("trusted", trusted), ("refined", refined))
    ]
    return summaries[0].unionByName(summaries[1]).unionByName(summaries[2])


EXPORT_SCHEMA = (
    "trip_id bigint, pickup_datetime string, dropoff_datetime string, passenger_count bigint, trip_distance double, "
    "fare_amount double, pickup_location_id string, dropoff_location_id string"
)
TIMES = ("pickup_datetime", "dropoff_datetime")


def load_csv_export(spark: SparkSession, path: str, time_layout: str, output_dir: str | None = None) -> DataFrame:
    """Trips from a headed CSV export, with times read by ``time_layout`` such as ``dd/MM/yyyy HH:mm``.

    A time that does not fit the layout is NULL and counts in ``time_errors``.
    Every line is loaded; lines with such times are also written, with their
    original text, to the table ``quarantine`` beside the loaded one.
    """
    lines = spark.read.schema(EXPORT_SCHEMA).option("header", True).option("enforceSchema", False).csv(path)
    texts = {f"{c}_text": F.col(c) for c in TIMES}
    typed = lines.withColumns(texts).withColumns(
        {c: timestamp_in_layout(c, time_layout) for c in TIMES}
        | {c: ascii_int_id(c) for c in ("pickup_location_id", "dropoff_location_id")}
    )
    errors = sum((F.col(f"{c}_text").isNotNull() & F.col(c).isNull()).cast("int") for c in TIMES)
    folder = run_folder(spark, "csv_export", output_dir)
    loaded = persist_table(spark, typed.withColumn("time_errors", errors), "csv_export", "loaded", folder)
    persist_table(spark, loaded.where("time_errors > 0"), "csv_export", "quarantine", folder)
    return loaded.drop(*texts)
