"""Versioned tables: readers never see a partly written table.

Every write goes to a fresh version folder.  A version becomes current only
when a row naming it is appended to the store's manifest, which is a single
small Parquet file per commit; a failed or interrupted write leaves an
unreferenced folder behind and the previous version stays current.  Several
tables committed in one call become current together, which is how the gold
dimensions and the fact that uses their keys are published as one unit.

Commits are numbered in sequence; a store has one writer at a time (the
load that owns it), which keeps the numbering and so the current versions
unambiguous.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MANIFEST_SCHEMA = (
    "layer STRING, table_name STRING, path STRING, row_count BIGINT, committed_at TIMESTAMP_NTZ, commit_seq BIGINT"
)


@dataclass(frozen=True)
class Version:
    layer: str
    table_name: str
    path: str
    row_count: int


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def write(self, df: DataFrame, layer: str, table_name: str) -> Version:
        """Write ``df`` as a new, not yet current, version; count rows on the way."""
        path = f"{self.root}/{layer}/{table_name}/v-{uuid.uuid4().hex}"
        obs = Observation(f"rows_{uuid.uuid4().hex}")
        df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        return Version(layer, table_name, path, int(obs.get["rows"]))

    def commit(self, versions: list[Version]) -> None:
        """Make ``versions`` current, all in one manifest file."""
        now = dt.datetime.now()
        last = self.manifest().agg(F.max("commit_seq")).first()[0]
        seq = (last or 0) + 1
        rows = [(v.layer, v.table_name, v.path, v.row_count, now, seq) for v in versions]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{self.root}/_manifest"
        )

    def manifest(self) -> DataFrame:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.root}/_manifest")
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)

    def current(self) -> DataFrame:
        """The current version of every table: (layer, table_name, path, row_count)."""
        w = Window.partitionBy("layer", "table_name").orderBy(F.col("commit_seq").desc())
        return (
            self.manifest()
            .withColumn("_n", F.row_number().over(w))
            .where("_n = 1")
            .select("layer", "table_name", "path", "row_count")
        )

    def current_version(self, layer: str, table_name: str) -> Version | None:
        rows = self.current().where((F.col("layer") == layer) & (F.col("table_name") == table_name)).collect()
        if not rows:
            return None
        r = rows[0]
        return Version(r.layer, r.table_name, r.path, r.row_count)

    def read(self, layer: str, table_name: str) -> DataFrame:
        v = self.current_version(layer, table_name)
        if v is None:
            raise KeyError(f"{layer}.{table_name} has no committed version")
        return self.spark.read.parquet(v.path)
