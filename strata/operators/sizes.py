"""Row counts of small tables, remembered by plan.

Join planning needs the size of a dimension before deciding to broadcast
it.  Counting a stored table is cheap but still a Spark job, and a query may
join the same dimension several times.  Counts are remembered per semantic
plan hash, but only for plans that read write-once data under the session's
checkpoint folder (such as keyed dimension tables), so a table rewritten in
place elsewhere is always counted afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import checkpoint_root, new_run_dir

_ROWS: dict[int, int] = {}


def _normal(uri: str) -> str:
    """``file:/x`` and ``file:///x`` name the same local path."""
    if uri.startswith("file:"):
        return "file:/" + uri[len("file:"):].lstrip("/")
    return uri


def _write_once(df: DataFrame) -> bool:
    root = _normal(checkpoint_root(df.sparkSession).rstrip("/")) + "/"
    files = df.inputFiles()
    return bool(files) and all(_normal(f).startswith(root) for f in files)


def remember_rows(df: DataFrame, rows: int) -> None:
    _ROWS[df.semanticHash()] = rows


def row_count(df: DataFrame) -> int:
    """``df.count()``, answered from memory for write-once plans counted before."""
    key = df.semanticHash()
    if key in _ROWS:
        return _ROWS[key]
    rows = df.count()
    if _write_once(df):
        _ROWS[key] = rows
    return rows


def stored_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` as a working table, for results that are counted or read more than once."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
