"""Tests for scratch storage of intermediate results."""

from types import SimpleNamespace

import pytest

from tillworks.session import run_concurrently
from tillworks.sources.files import exists
from tillworks.workspace import (
    materialize,
    new_scratch_path,
    get_shared_folder,
    temporary_spills,
)


def session_stub(master: str, conf: dict):
    context = SimpleNamespace(master=master, folder=None)
    context.getCheckpointDir = lambda: context.folder
    context.setCheckpointDir = lambda folder: setattr(context, "folder", folder)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    spark = session_stub("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_path(spark, "job")
    second = new_scratch_path(spark, "job")
    assert first != second
    assert first.startswith("hdfs:///shared/tillworks/job-")


def test_only_local_session_falls_back_to_temp_dir():
    local_spark = session_stub("local[2]", {})
    assert (
        get_shared_folder(local_spark)
        == get_shared_folder(local_spark)
        == local_spark.sparkContext.folder
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_stub("yarn", {}))


def test_materialized_result_is_unaffected_by_source_overwrite(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "source"))
    materialized = materialize(spark.read.parquet(str(tmp_path / "source")))
    spark.range(1).write.parquet(str(tmp_path / "source"), mode="overwrite")
    assert materialized.count() == 5


def test_temporary_spills_are_deleted_on_exit(spark):
    with temporary_spills(spark) as spill:
        (path,) = spill(spark.range(5, numPartitions=1)).inputFiles()
        assert exists(spark, path)
    assert not exists(spark, path) and exists(spark, get_shared_folder(spark))


def test_concurrent_actions_inherit_job_description(spark):
    context = spark.sparkContext
    context.setJobDescription("nightly")
    descriptions = run_concurrently(
        spark, lambda _: context.getLocalProperty("spark.job.description"), "ab"
    )
    context.setJobDescription(None)
    assert descriptions == {"a": "nightly", "b": "nightly"}
