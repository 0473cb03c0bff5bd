"""Writing a job's tables and handing back DataFrames read from them.

Reading back what was written cuts the lineage: later consumers start from
files on shared storage instead of recomputing the whole plan, and a lost
executor cannot force a recomputation from raw input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from cabmetrics.sources.sinks import read_table, write_table
from cabmetrics.workspace import run_folder

log = logging.getLogger("cabmetrics")


def persist_table(
    spark: SparkSession,
    df: DataFrame,
    job: str,
    name: str,
    output_dir: str | None = None,
    partition_by: tuple[str, ...] = (),
) -> DataFrame:
    """Write ``df`` as table ``name`` of the run folder and return it read back."""
    path = f"{run_folder(spark, job, output_dir)}/{name}"
    write_table(df, path, partition_by)
    log.info("wrote %s", path)
    return read_table(spark, path, like=df)
