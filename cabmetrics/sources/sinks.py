"""Writers: partition-replacing table writes and the JSON report sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write ``df`` as Parquet at ``path``.

    Without partition columns the path must not exist yet: nothing already
    there is ever replaced.  With partition columns the write replaces only
    the partitions present in ``df`` (dynamic overwrite) and leaves the
    others untouched, so re-running one delivery replaces its own rows in
    the table instead of adding to them.
    """
    if partition_by:
        writer = (
            df.write.format("parquet")
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
        )
    else:
        writer = df.write.format("parquet").mode("errorifexists")
    writer.save(path)


def read_table(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a table written by ``write_table``, in the column order of ``like``."""
    if like is None:
        return spark.read.parquet(path)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


def write_json(df: DataFrame, path: str) -> None:
    """Write a small ``df`` (a report) as one JSON-lines file at a new ``path``, NULL fields kept."""
    df.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", False).json(path)
