"""Session helpers: shared folders and lineage cuts."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root, cut_lineage, job_folder


def test_cut_lineage_keeps_rows_and_drops_the_source_plan(spark, tmp_path):
    src = str(tmp_path / "src")
    spark.range(0, 1000).withColumn("g", F.col("id") % 7).write.parquet(src)
    agg = spark.read.parquet(src).groupBy("g").agg(F.sum("id").alias("s"))
    cut = cut_lineage(agg)
    assert sorted(cut.collect()) == sorted(agg.collect())
    plan = cut._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "Exchange" not in plan


def test_job_folders_live_under_the_checkpoint_root(spark):
    a = job_folder(spark, "job", "/data/x")
    assert a.startswith(checkpoint_root(spark) + "/")
    assert a == job_folder(spark, "job", "/data/x")
    assert a != job_folder(spark, "job", "/data/y")
