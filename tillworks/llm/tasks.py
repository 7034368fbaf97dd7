"""Run Python code inside Spark tasks on Arrow batches of bounded size.

``spark.sql.execution.arrow.maxBytesPerBatch`` is set to 4 MB unless the session already sets it.
"""

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.sources import files
from tillworks.workspace import new_scratch_path

Batches = Iterable[pa.RecordBatch]
Columns = Mapping[str, Any]

_SLICE_BYTES = 4 << 20
_ROW_BYTES = 500
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).resolve().parents[1]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()

# Per Python worker: maps the most recent step's id to the objects cached across that step's tasks.
_worker_cache: dict[uuid.UUID, dict] = {}


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns | list[dict]]],
    schema: str,
) -> DataFrame:
    """Run ``func`` once per partition.

    ``func`` yields mappings of column name to values, or lists of rows. Fields missing from a row
    are null.
    """
    _prepare_session(df.sparkSession)
    arrow_schema = _arrow_schema(df.sparkSession, schema)
    step_id = uuid.uuid4()

    def process_partition(batches):
        _activate_step_cache(step_id)
        for output in func(batches):
            if isinstance(output, list):
                yield pa.RecordBatch.from_pylist(output, arrow_schema)
            else:
                yield pa.RecordBatch.from_pydict(output, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Run ``func`` once per group. The caller must ensure that group sizes are bounded."""
    _prepare_session(df.sparkSession)
    arrow_schema = _arrow_schema(df.sparkSession, schema)
    return df.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(func(group), arrow_schema), schema
    )


def drop_rows_by_text(
    df: DataFrame, text: Column, predicate: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Drop rows whose ``text`` matches ``predicate``, without a shuffle.

    Only the text is sent to Python; other columns stay in the JVM.
    """
    _prepare_session(df.sparkSession)
    step_id = uuid.uuid4()

    @F.arrow_udf("boolean")
    def is_rejected(texts: pa.Array) -> pa.Array:
        _activate_step_cache(step_id)
        slices = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.array(np.concatenate([predicate(batch["text"]) for batch in slices]))

    return df.where(~is_rejected(text))


def get_or_build_cached(factory: Callable[[str], Any], argument: str) -> Any:
    """Return ``factory(argument)``, cached per worker until that worker runs a different step."""
    (step_cache,) = _worker_cache.values()
    if (factory, argument) not in step_cache:
        step_cache[factory, argument] = factory(argument)
    return step_cache[factory, argument]


def slice_text_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about 4 MB of ``text``. Individual texts are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
        starts = np.flatnonzero(np.diff(byte_offsets // _SLICE_BYTES, prepend=-1))
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)
            # Release unused memory so the worker does not retain Arrow's peak allocation.
            pa.default_memory_pool().release_unused()


def batch_rows_by_size(
    rows: Iterable[dict], payload_field: str
) -> Iterator[list[dict]]:
    """Group rows into batches of about 4 MB, estimated from the length of ``payload_field``."""
    batch, batch_bytes = [], 0
    for row in rows:
        batch.append(row)
        batch_bytes += _ROW_BYTES + len(row.get(payload_field) or ())
        if batch_bytes >= _SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _activate_step_cache(step_id: uuid.UUID) -> None:
    if step_id not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[step_id] = {}


def _prepare_session(spark: SparkSession) -> None:
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _SLICE_BYTES)


def _arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    return to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once, unless it was loaded from a ``--py-files`` archive."""
    context = spark.sparkContext
    with _ship_lock:
        if context in _shipped_contexts or not _PACKAGE.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for module in sorted(_PACKAGE.rglob("*.py")):
                archive.writestr(
                    str(module.relative_to(_PACKAGE.parent)), module.read_bytes()
                )
        path = files.qualify_path(
            spark, f"{new_scratch_path(spark, 'code')}/{_PACKAGE.name}-tasks.zip"
        )
        files.write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(path)
        _shipped_contexts.add(context)
