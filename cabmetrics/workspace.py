"""Where jobs write their tables when the caller names no folder.

Jobs write to the shared folder named by the session's ``spark.checkpoint.dir``
setting, never to a machine-local temporary folder, so executors on every node
see the same files and a lost executor does not lose written output.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession


class WorkspaceNotConfigured(RuntimeError):
    """Raised when no output folder is given and the session names none."""


def shared_root(spark: SparkSession) -> str:
    """The shared folder of ``spark.checkpoint.dir`` (conf or context)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise WorkspaceNotConfigured(
            "set spark.checkpoint.dir to a shared folder, or pass an output folder"
        )
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str, output_dir: str | None = None) -> str:
    """``output_dir`` if given, else a fresh folder for this run of ``job``."""
    if output_dir:
        return output_dir.rstrip("/")
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/cabmetrics/{job}/{stamp}-{uuid.uuid4().hex[:8]}"
