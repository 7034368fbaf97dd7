"""Base class and file source shared by the streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.schemas import get_ingested_schema
from tillworks.sources import files
from tillworks.sources.keyed_table import KeyedTable


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream a raw table's Parquet files from ``folder`` and its subdirectories."""
    reader = spark.readStream.schema(get_ingested_schema(table)).option(
        "recursiveFileLookup", True
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one shared ``folder``.

    Restarting with the same ``folder`` resumes from the checkpoint. Spark replays an unfinished
    batch with the same id, so ``process`` must be idempotent.
    """

    # The raw tables that the job reads as streams.
    tables: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with one input stream per entry in ``tables``.

        With a trigger ``interval`` the job keeps running; by default it processes all available
        data and stops.
        """
        checkpoint_path = f"{self.folder}/checkpoint"
        marker_path = f"{self.folder}/started.json"
        if files.exists(self.spark, marker_path) and not files.exists(
            self.spark, checkpoint_path
        ):
            # Batch ids would restart at 0 and overwrite the output of earlier batches.
            raise RuntimeError(
                f"{checkpoint_path} is gone; start the job in a new folder."
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        query = (
            self.combine(*streams)
            .writeStream.foreachBatch(self.process)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .start()
        )
        files.write_json_metadata(self.spark, marker_path, {"query_id": query.id})
        return query

    def compact(self) -> None:
        """Compact the job's keyed tables. Call this only while the job is stopped."""
        for table in vars(self).values():
            if isinstance(table, KeyedTable):
                table.compact()

    def combine(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream whose micro-batches are passed to ``process``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored result."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the stored result."""
