"""Working tables go when nothing reads them any more."""

from __future__ import annotations

import os
import subprocess
import sys

from pyspark.sql import functions as F

from strata.operators import dense_key
from strata.session import new_run_dir, release

SCRIPT = """
from pyspark.sql import SparkSession, functions as F
from strata.operators import dense_key
import sys
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.checkpoint.dir", sys.argv[1]).getOrCreate()
keyed = dense_key(spark.range(5), [F.col("id")], "key")
print(keyed.count(), len(keyed.inputFiles()) > 0)
spark.stop()
"""


def test_working_tables_end_with_the_process(tmp_path):
    (tmp_path / "kept").mkdir()
    done = subprocess.run([sys.executable, "-c", SCRIPT, str(tmp_path)], capture_output=True, text=True, timeout=300, env=os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)})
    assert done.stdout.split() == ["5", "True"], done.stderr
    assert not list(tmp_path.rglob("*.parquet")) and (tmp_path / "kept").is_dir()


def test_release_deletes_only_what_the_table_reads(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    given, other = spark.read.parquet(str(tmp_path / "given")), new_run_dir(spark, "other")
    spark.range(3).write.parquet(other)
    keyed = dense_key(given, [F.col("id")], "key")
    folder = keyed.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file:").replace("//", "/")
    assert os.path.isdir(folder)
    release(keyed, given)
    assert not os.path.exists(folder)
    assert given.count() == 3 == spark.read.parquet(other).count()
