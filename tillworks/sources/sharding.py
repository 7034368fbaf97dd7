"""Parquet datasets sharded by key, so a batch can look up its keys without a full scan.

Each row's key maps to an integer *position*. Position ranges are assigned to partition directories
("shards"), and files are sorted by position and use small pages. A lookup lists only the shards
it needs and uses Parquet statistics to skip pages outside its ranges.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tillworks.functions.times import SECONDS_PER_DAY, epoch_seconds
from tillworks.operators.frames import empty_frame
from tillworks.sources import files

SHARD, BATCH = "shard", "batch"
_POSITION = "_position"
_ROWS_PER_PAGE = 512
_CELLS_PER_SHARD = 256
_MAX_RANGES = 48


@dataclass(frozen=True)
class IdBlockSharding:
    """Assigns blocks of consecutive ids round-robin to a fixed number of shards.

    Any ids work, but ids that increase over time give the best locality for recent data. A good
    ``block_size`` is the number of ids issued in a day.
    """

    block_size: int = 1 << 20
    shards: int = 1024

    @property
    def width(self) -> int:
        return self.block_size

    def position(self, key: Column) -> Column:
        return key


@dataclass(frozen=True)
class DateSharding:
    """Assigns ``length``-day intervals of a time key round-robin to a fixed number of shards.

    Rows with a null timestamp fall back to the id column ``or_by_id``, if set.
    """

    length: int = 1
    shards: int = 1024
    or_by_id: str | None = None

    @property
    def width(self) -> int:
        return self.length * SECONDS_PER_DAY

    def position(self, key: Column) -> Column:
        # Null timestamps are rare, so thousands of ids share a position.
        id_fallback = [F.shiftright(self.or_by_id, 14)] if self.or_by_id else []
        return F.coalesce(epoch_seconds(key), *id_fallback)


@dataclass(frozen=True)
class SingleShard:
    """Assigns all rows to one shard. Suits small tables and logs that need no key lookups."""

    shards: ClassVar[int] = 1
    width: ClassVar[int] = 1

    def position(self, key: Column) -> Column:
        return F.lit(0)


Sharding = IdBlockSharding | DateSharding | SingleShard


class ScanBounds(NamedTuple):
    """The ``shards`` and inclusive position ``ranges`` to scan for a set of keys."""

    shards: frozenset[int]
    ranges: list[tuple[int, int]]


@dataclass(frozen=True)
class ShardedDataset:
    """A dataset with ``schema`` at ``path``, partitioned by applying ``sharding`` to ``key``."""

    spark: SparkSession
    path: str
    schema: StructType
    key: str
    sharding: Sharding

    def reach_of(self, df: DataFrame) -> ScanBounds:
        """Compute scan bounds that cover the keys in ``df``, excluding the widest gaps.

        The number of cells collected per shard is capped, regardless of the row count.
        """
        position = self._position()
        width = self.sharding.width
        cell = F.floor(F.pmod(position, F.lit(width)) / width * _CELLS_PER_SHARD)
        cells = (
            df.groupBy(self._shard(), cell)
            .agg(F.min(position), F.max(position))
            .collect()
        )
        ranges: list[tuple[int, int]] = []
        for low, high in sorted(row[2:] for row in cells):
            if ranges and low <= ranges[-1][1]:
                ranges[-1] = ranges[-1][0], max(high, ranges[-1][1])
            else:
                ranges.append((low, high))
        gaps = [(left[1], right[0]) for left, right in pairwise(ranges)]
        widest_gaps = sorted(
            sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_RANGES - 1]
        )
        edges = (
            [
                ranges[0][0],
                *(edge for gap in widest_gaps for edge in gap),
                ranges[-1][1],
            ]
            if ranges
            else []
        )
        return ScanBounds(
            frozenset(row[0] for row in cells), list(zip(edges[::2], edges[1::2]))
        )

    def _position(self) -> Column:
        return F.zeroifnull(self.sharding.position(F.col(self.key))).cast("bigint")

    def _shard(self) -> Column:
        block_index = F.call_function(
            "div", self._position(), F.lit(self.sharding.width)
        )
        return F.pmod(block_index, F.lit(self.sharding.shards))

    def _write(
        self, df: DataFrame, folder: str, batch_id: int, whole: bool = False
    ) -> None:
        """Overwrite matching ``shard=S/batch=N`` partitions, or all of ``folder`` if ``whole``."""
        self._check_sharding()
        sharded_df = df.to(self.schema).withColumns(
            {SHARD: self._shard(), BATCH: F.lit(batch_id)}
        )
        if not isinstance(self.sharding, SingleShard):
            sharded_df = (
                sharded_df.withColumn(_POSITION, self._position())
                .hint("rebalance", SHARD)
                .sortWithinPartitions(SHARD, BATCH, _POSITION)
            )
        options = {
            "partitionOverwriteMode": "static" if whole else "dynamic",
            "parquet.page.row.count.limit": _ROWS_PER_PAGE,
        }
        writer = (
            sharded_df.write.mode("overwrite")
            .options(**options)
            .partitionBy(SHARD, BATCH)
        )
        writer.parquet(f"{self.path}/{folder}")

    def _read(self, folder: str, bounds: ScanBounds | None) -> DataFrame:
        """Read all rows, or those within ``bounds``, including their ``batch`` column."""
        root = f"{self.path}/{folder}"
        shard_dirs = {
            name
            for name in files.list_directory(self.spark, root)
            if name.startswith(SHARD)
        }
        if bounds is not None:
            shard_dirs &= {f"{SHARD}={shard}" for shard in bounds.shards}
        internal_fields = [
            StructField(name, LongType()) for name in (_POSITION, SHARD, BATCH)
        ]
        schema = StructType([*self.schema, *internal_fields])
        if not shard_dirs:
            return empty_frame(self.spark, schema).drop(_POSITION, SHARD)
        reader = self.spark.read.schema(schema).option("basePath", root)
        df = reader.parquet(*(f"{root}/{name}" for name in shard_dirs))
        if bounds is not None:
            df = df.filter(
                reduce(or_, (F.col(_POSITION).between(*r) for r in bounds.ranges))
            )
        return df.drop(_POSITION, SHARD)

    def _check_sharding(self) -> None:
        """Record the sharding and reject changes, which would send lookups to the wrong shards."""
        layout_path = f"{self.path}/layout.json"
        sharding = f"{self.sharding} of {self.key}"
        stored_sharding = files.read_json_metadata(self.spark, layout_path).get(
            "sharding"
        )
        if stored_sharding is None:
            files.write_json_metadata(self.spark, layout_path, {"sharding": sharding})
        elif stored_sharding != sharding:
            raise ValueError(
                f"{self.path} is sharded by {stored_sharding}, not by {sharding}."
            )
