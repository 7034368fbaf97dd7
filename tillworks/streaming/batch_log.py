"""An append-only log of streaming micro-batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.sources.sharding import BATCH, ScanBounds, ShardedDataset


class BatchLog(ShardedDataset):
    """A Parquet log in ``rows/shard=S/batch=N``. A replayed batch overwrites its own partitions."""

    def read(self, bounds: ScanBounds | None = None) -> DataFrame:
        """Read all rows, or those within ``bounds``."""
        return self._read("rows", bounds).drop(BATCH)

    def added_by(self, batch_id: int, bounds: ScanBounds) -> DataFrame:
        """Read the rows within ``bounds`` written by the given batch."""
        return self._read("rows", bounds).filter(F.col(BATCH) == batch_id).drop(BATCH)

    def added_before(self, batch_id: int, bounds: ScanBounds) -> DataFrame:
        """Read the rows within ``bounds`` written by earlier batches."""
        return self._read("rows", bounds).filter(F.col(BATCH) < batch_id).drop(BATCH)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write ``df`` to the log under ``batch_id``."""
        self._write(df, "rows", batch_id)

    def append_unseen(self, df: DataFrame, batch_id: int) -> ScanBounds:
        """Append distinct rows not found in earlier batches; return the scan bounds of ``df``."""
        columns = self.schema.names
        bounds = self.reach_of(df)
        # Hashes are small enough to broadcast, which avoids shuffling the log. They only select
        # candidate duplicates; full rows are compared below.
        row_hash = F.xxhash64(*columns).alias("_hash")
        candidates = (
            self.added_before(batch_id, bounds)
            .select("*", row_hash)
            .join(df.select(row_hash).distinct(), "_hash", "semi")
        )
        new_rows = (
            df.select(*columns, F.lit(False).alias("_seen"))
            .unionByName(candidates.select(*columns, F.lit(True).alias("_seen")))
            .groupBy(*columns)
            .agg(F.bool_or("_seen").alias("_seen"))
            .filter(~F.col("_seen"))
        )
        self.append(new_rows, batch_id)
        return bounds
