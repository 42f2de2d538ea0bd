"""Checkpoint folders of local sessions, and the number of tasks for tables of any size."""

import os
import subprocess
import sys
import tempfile

from pitwall.operators.session_metrics import stored_summary
from pitwall.plans.ingest import lap_table
from pitwall.session import tasks_for

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
from pitwall.session import checkpoint_dir, new_work_path
assert spark.sparkContext.getCheckpointDir() is None
folder = checkpoint_dir(spark)
assert new_work_path(spark, "x").startswith(folder)
print("rows", spark.range(5).checkpoint(eager=True).count())
"""


def test_checkpoint_folder_when_none_is_configured():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=tempfile.mkdtemp(prefix="empty-spark-conf-"))
    out = subprocess.run([sys.executable, "-c", SCRIPT.format(repo=repo)], env=env, capture_output=True, text=True,
                         timeout=300)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "rows 5" in out.stdout


def test_tasks_that_sort_their_rows_do_not_grow_with_the_table(spark):
    cores = spark.sparkContext.defaultParallelism
    assert [tasks_for(spark, n) for n in (0, 1, 10_001)] == [1, 1, min(2, cores)]
    assert tasks_for(spark, 100_000_000) == 500


def test_summary_is_dealt_by_its_size(spark, small_dir, monkeypatch):
    monkeypatch.setattr("pitwall.session.TASK_ROWS", 100)
    summary = stored_summary(lap_table(spark, small_dir))
    rows = summary.count()
    assert summary.rdd.getNumPartitions() == -(-rows // 100) > spark.sparkContext.defaultParallelism
