"""Shared, durable storage for intermediate results, with checkpointing and caching helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.files import temporary_folder
from tillworks.sources.parquet import write_parquet


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Where that is unset, a local session gets a temporary folder. A cluster session does not,
    because its executors could not share one.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="tillworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/tillworks/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def spill(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder, truncating its lineage.

    Use this instead of ``materialize`` for iterative self-joins. A checkpoint retains the
    optimizer's size estimate, which each iteration squares, whereas a Parquet scan uses the
    actual file size.
    """
    return write_parquet(df, new_scratch_path(df.sparkSession, "spill"))


@contextmanager
def temporary_spills(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``spill``-like function for iterative jobs and delete its files on exit."""
    with temporary_folder(spark, f"{get_shared_folder(spark)}/tillworks") as folder:
        yield lambda df: write_parquet(df, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` until the block exits. Lineage is kept, so lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
