"""A merge-on-read Parquet table that supports upserts by key.

Plain Parquet has no ``MERGE``, and rewriting partitions is expensive for a small change. Changes
are therefore appended and merged at read time. ``compact`` writes the merged result as a new base
snapshot; run it periodically to keep reads fast.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.upsert import get_latest_version_rows
from tillworks.sources import files
from tillworks.sources.sharding import BATCH, ScanBounds, ShardedDataset

_BASE_BATCH_ID = -1


@dataclass(frozen=True)
class KeyedTable(ShardedDataset):
    """A merge-on-read table that supports one writer at a time.

    ``combine`` merges the stored rows, which include a ``batch`` column, into the current state.
    By default, each key keeps all its rows from the latest batch that contains it.

    Each base snapshot has a versioned directory, which also holds subsequent batches. A write is
    visible only once its commit marker exists, so readers and reruns never see a partial write.
    Nothing is deleted; the ``rows`` of older versions are no longer read and can be left to expire.
    """

    combine: Callable[[DataFrame], DataFrame] | None = None

    def read(self, bounds: ScanBounds | None = None) -> DataFrame:
        """Read all rows, or at least those within ``bounds``. Empty before the first write."""
        version = self._base()
        started, committed = self._batches(version)
        df = self._read(f"{version}/rows", bounds).filter(
            ~F.col(BATCH).isin(started - committed)
        )
        if committed - {_BASE_BATCH_ID}:
            df = (
                self.combine(df)
                if self.combine
                else get_latest_version_rows(df, self.key, BATCH)
            )
        return df.select(*self.schema.names)

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append a batch of changes. The write is idempotent when ``batch_id`` is given.

        Batch ids must be non-negative. Pass one for every append to a table, or for none.
        """
        version = self._base()
        if batch_id is None:
            batch_id = max(self._batches(version)[0], default=_BASE_BATCH_ID) + 1
        elif batch_id < 0:
            raise ValueError(f"A batch id cannot be negative, as {batch_id} is.")
        elif self.has_batch(batch_id):
            return
        self._store(df, version, batch_id)

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(self._is_done(version, batch_id) for version in self._folders())

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents with ``df``."""
        self._store(df, self._base() + 1, _BASE_BATCH_ID)

    def compact(self) -> str:
        """Merge any changes into a new snapshot of just the current rows, and return its path."""
        if self._batches(self._base())[0] != {_BASE_BATCH_ID}:
            self.replace(self.read())
        return f"{self.path}/{self._base()}/rows"

    def _store(self, df: DataFrame, version: int, batch_id: int) -> None:
        marker_prefix = f"{self.path}/{version}/notes/{batch_id}"
        files.write_json_metadata(self.spark, f"{marker_prefix}.begun", {})
        self._write(df, f"{version}/rows", batch_id, whole=batch_id == _BASE_BATCH_ID)
        files.write_json_metadata(self.spark, f"{marker_prefix}.done", {})

    def _folders(self) -> list[int]:
        names = files.list_directory(self.spark, self.path)
        return sorted((int(name) for name in names if name.isdigit()), reverse=True)

    def _base(self) -> int:
        return next((v for v in self._folders() if self._is_done(v, _BASE_BATCH_ID)), 0)

    def _is_done(self, version: int, batch_id: int) -> bool:
        return files.exists(self.spark, f"{self.path}/{version}/notes/{batch_id}.done")

    def _batches(self, version: int) -> tuple[set[int], set[int]]:
        """Return the started and committed batch ids for a snapshot version."""
        markers = files.list_directory(self.spark, f"{self.path}/{version}/notes")

        def get_batch_ids(suffix: str) -> set[int]:
            return {
                int(name.removesuffix(suffix))
                for name in markers
                if name.endswith(suffix)
            }

        return get_batch_ids(".begun"), get_batch_ids(".done")
