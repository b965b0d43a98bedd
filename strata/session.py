"""Where jobs keep intermediate and published data.

Jobs never pick a machine-local folder on their own: they write under the
shared folder that the session names in ``spark.checkpoint.dir``.  Reliable
checkpoints (``DataFrame.checkpoint``) land there as well, so lineage can be
cut and an executor loss only re-reads materialised files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, activating it if only configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


_session_folders: dict[tuple[str, str], str] = {}
_run_folders: dict[str, str] = {}


def _hadoop_path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root.

    DataFrames read such working tables lazily, so they stay until the session's
    Spark process ends, or until ``release`` is called.
    """
    root = checkpoint_root(spark).rstrip("/")
    session = (spark.sparkContext.applicationId, root)
    if session not in _session_folders:
        folder = f"{root}/strata/session-{uuid.uuid4().hex}"
        path, files = _hadoop_path(spark, folder)
        files.mkdirs(path)
        files.deleteOnExit(path)
        _session_folders[session] = folder
    name = f"{job}-{uuid.uuid4().hex}"
    _run_folders[name] = f"{_session_folders[session]}/{name}"
    return _run_folders[name]


def release(*tables: DataFrame) -> None:
    """Delete the working tables that ``tables`` read; nothing may read these any more."""
    for table in tables:
        for name in {part for file in table.inputFiles() for part in file.split("/")} & _run_folders.keys():
            path, files = _hadoop_path(table.sparkSession, _run_folders.pop(name))
            files.delete(path, True)
