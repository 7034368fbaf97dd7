"""Split sessions into visits by inactivity gap, handling out-of-order events."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.analytics.clickstream import PURCHASE, session_devices
from tillworks.functions.times import epoch_seconds, time_bucket
from tillworks.operators.cleaning import filter_valid_times, drop_missing
from tillworks.operators.upsert import get_latest_row_per_key
from tillworks.sources import files
from tillworks.sources.keyed_table import KeyedTable
from tillworks.sources.sharding import BATCH, IdBlockSharding
from tillworks.streaming.batch_log import BatchLog
from tillworks.streaming.job import StreamJob
from tillworks.workspace import cached

_EVENT_KEY = ["session_id", "event_id"]
_VISIT_KEY = ["session_id", "visit_start"]


class SessionVisitsJob(StreamJob):
    """Maintains one row per visit. A late event can extend a visit or merge two adjacent visits.

    No session is ever reread or sorted in full, even a crawler's. Each batch is aggregated to one
    interval per session and time bucket (as wide as the inactivity gap), and the intervals are
    merged with those sessions' stored visits. Only changed visits are written; a visit merged
    into another gets a tombstone row with a null ``visit_end``.

    Distinct event id counts are not additive across intervals, but counts of distinct occurrences
    (event id and timestamp pairs, stored as ``sightings``) are. The rare ids with multiple
    timestamps are tracked in ``repeats``, and their duplicate count is subtracted.
    """

    tables = ("events",)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sessions: DataFrame,
        inactivity_gap_minutes: int = 30,
        sharding: IdBlockSharding = IdBlockSharding(),
    ):
        super().__init__(spark, folder)
        self.sessions = sessions
        self.pause_seconds = inactivity_gap_minutes * 60
        event_schema = StructType.fromDDL(
            "session_id bigint, event_id bigint, timestamp timestamp_ntz"
        )
        visit_schema = StructType.fromDDL(
            "session_id bigint, visit_start timestamp_ntz, visit_end timestamp_ntz,"
            " event_count bigint, bounced boolean, purchased boolean, device string,"
            " sightings bigint"
        )
        self.sightings = BatchLog(
            spark, f"{folder}/sightings", event_schema, "event_id", sharding
        )
        self.repeats = BatchLog(
            spark, f"{folder}/repeats", event_schema, "session_id", sharding
        )
        self.visits = KeyedTable(
            spark,
            f"{folder}/visits",
            visit_schema,
            "session_id",
            sharding,
            _get_current_visits,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = drop_missing(
            filter_valid_times(batch_df, "timestamp"), [*_EVENT_KEY, "event_type"]
        ).select(
            *_EVENT_KEY,
            "timestamp",
            (F.col("event_type") == PURCHASE).alias("purchased"),
        )
        with cached(valid_df) as events:
            intervals = self._spans(events, unseen=self._remember(events, batch_id))
            bounds = self.visits.reach_of(events)
            session_ids = events.select("session_id").distinct()
            with cached(
                self.visits.read(bounds).join(session_ids, "session_id", "semi")
            ) as stored_df:
                merged_df = self._merge(
                    stored_df.select(*intervals.columns).unionByName(intervals)
                )
                counted_df = self._count_events(merged_df, self.repeats.read(bounds))
                visits = counted_df.join(
                    self._devices.read(bounds), "session_id", "left"
                )
                self.visits.append(_diff_visits(stored_df, visits), batch_id)

    def read(self) -> DataFrame:
        return self.visits.read().drop("sightings")

    @cached_property
    def _devices(self) -> KeyedTable:
        """The session-to-device lookup table, rebuilt if its source files have changed."""
        schema = StructType.fromDDL("session_id bigint, device string")
        path = f"{self.folder}/devices"
        source_files = self.sessions.inputFiles()
        devices = KeyedTable(
            self.spark, path, schema, "session_id", self.visits.sharding
        )
        fingerprint = (
            {"files": files.compute_fingerprint(self.spark, *source_files)}
            if source_files
            else {}
        )
        if (
            not fingerprint
            or files.read_json_metadata(self.spark, f"{path}/origin.json")
            != fingerprint
        ):
            devices.replace(session_devices(self.sessions))
            files.write_json_metadata(self.spark, f"{path}/origin.json", fingerprint)
        return devices

    def _remember(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Store and return new event occurrences.

        If an id now has multiple occurrences, all of them are also appended to ``repeats``.
        """
        bounds = self.sightings.append_unseen(events, batch_id)
        new_occurrences = self.sightings.added_by(batch_id, bounds)
        event_keys = new_occurrences.select(*_EVENT_KEY).distinct()
        occurrences = self.sightings.read(bounds).join(event_keys, _EVENT_KEY, "semi")
        duplicate_keys = (
            occurrences.groupBy(*_EVENT_KEY).count().filter(F.col("count") > 1)
        )
        self.repeats.append(
            occurrences.join(duplicate_keys, _EVENT_KEY, "semi"), batch_id
        )
        return new_occurrences

    def _spans(self, events: DataFrame, unseen: DataFrame) -> DataFrame:
        """Aggregate events into one interval per session and time bucket.

        A previously seen occurrence can still set ``purchased``, but is not counted again.
        """
        updates = unseen.withColumns(
            {"purchased": F.lit(False), "sightings": F.lit(1)}
        ).unionByName(events.filter("purchased").withColumn("sightings", F.lit(0)))
        return (
            updates.groupBy(
                "session_id", time_bucket("timestamp", self.pause_seconds).alias("slot")
            )
            .agg(
                F.min("timestamp").alias("visit_start"),
                F.max("timestamp").alias("visit_end"),
                F.sum("sightings").alias("sightings"),
                F.bool_or("purchased").alias("purchased"),
            )
            .drop("slot")
        )

    def _merge(self, intervals: DataFrame) -> DataFrame:
        """Merge intervals separated by no more than the inactivity gap.

        A session has at most two intervals per time bucket.
        """
        window = Window.partitionBy("session_id").orderBy("visit_start")
        last_activity = F.max("visit_end").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap_seconds = epoch_seconds("visit_start") - epoch_seconds(last_activity)
        return (
            intervals.withColumn("after_pause", gap_seconds > self.pause_seconds)
            .withColumn("visit", F.count_if("after_pause").over(window))
            .groupBy("session_id", "visit")
            .agg(
                F.min("visit_start").alias("visit_start"),
                F.max("visit_end").alias("visit_end"),
                F.sum("sightings").alias("sightings"),
                F.bool_or("purchased").alias("purchased"),
            )
        )

    def _count_events(self, visits: DataFrame, duplicates: DataFrame) -> DataFrame:
        """Add the distinct ``event_count`` and the ``bounced`` flag to each visit.

        Visits in a session never share a time bucket, so duplicates are joined to visits by bucket.
        """
        start_bucket, end_bucket, event_bucket = (
            time_bucket(time_column, self.pause_seconds)
            for time_column in ("visit_start", "visit_end", "timestamp")
        )
        duplicate_counts = (
            visits.select(
                "session_id",
                "visit",
                F.explode(F.sequence(start_bucket, end_bucket)).alias("slot"),
            )
            .join(
                duplicates.distinct().withColumn("slot", event_bucket),
                ["session_id", "slot"],
            )
            .groupBy("session_id", "visit")
            .agg((F.count("*") - F.count_distinct("event_id")).alias("surplus"))
        )
        event_count = F.col("sightings") - F.zeroifnull("surplus")
        return visits.join(
            duplicate_counts, ["session_id", "visit"], "left"
        ).withColumns({"event_count": event_count, "bounced": event_count == 1})


def _diff_visits(stored_df: DataFrame, visits: DataFrame) -> DataFrame:
    """Return new and changed ``visits``, plus key-only tombstones for removed ones."""
    values = F.struct(*(name for name in stored_df.columns if name not in _VISIT_KEY))
    joined_df = visits.join(
        stored_df.select(*_VISIT_KEY, values.alias("before")), _VISIT_KEY, "full"
    )
    return joined_df.filter(~values.eqNullSafe(F.col("before")))


def _get_current_visits(changes: DataFrame) -> DataFrame:
    return drop_missing(
        get_latest_row_per_key(changes, _VISIT_KEY, BATCH), ["visit_end"]
    )
