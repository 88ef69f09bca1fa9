"""The command-line runner lists every job and writes a job's result."""

import os

from pyspark.sql import SparkSession

from starloom.cli import jobs, main


def test_every_listed_job_takes_spark_and_a_folder_and_is_documented():
    listed = jobs()
    assert len(listed) >= 50
    for name, fn in listed.items():
        assert fn.__code__.co_varnames[:2] == ("spark", "root"), name
        assert (fn.__doc__ or "").strip(), name


def test_runs_a_job_into_a_folder(spark, data_dir, tmp_path):
    out = str(tmp_path / "ranked")
    assert main(["report_season_region_rank", os.path.join(data_dir, "sf0.001"), "--out", out]) == 0
    assert SparkSession.getActiveSession().read.parquet(out).count() == 20


def test_existing_output_folders_are_never_replaced(spark, data_dir, tmp_path):
    import pytest
    from starloom.sources.sinks import write_table
    out = str(tmp_path / "kept")
    df = spark.range(3)
    write_table(df, out)
    with pytest.raises(Exception):
        write_table(spark.range(5), out)
    assert spark.read.parquet(out).count() == 3
    write_table(spark.range(5), out, replace=True)
    assert spark.read.parquet(out).count() == 5
    with pytest.raises(Exception):
        main(["report_season_region_rank", os.path.join(data_dir, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 5
