"""Daily batch pipeline: validate and clean six raw CSV inputs, then build reports and KPIs.

Scheduling and alerting are left to the orchestrator.
"""

import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.cleaning import CLEANING_SPECS, parse_timestamps
from tillworks.plans.clean_layer import store_clean_layer
from tillworks.plans.reports import ReportJobResult, run_reports
from tillworks.quality.raw import ValidationGate
from tillworks.schemas import TABLE_SCHEMAS, LOADED_AT, TABLES, get_ingested_schema
from tillworks.session import run_concurrently
from tillworks.sources import files
from tillworks.sources.csv import conform_to_schema, validate_header, read_csv_text
from tillworks.workspace import cached

log = logging.getLogger(__name__)

STAGES = ("validate", "clean", "report")

# Header columns required by the clean and report stages.
REQUIRED_COLUMNS = {
    "customers": {"name", "email", "country"},
    "orders": {"order_id", "customer_id", "order_time", "total_usd"},
    "products": {"product_id", "name", "category"},
    "order_items": {"order_id", "product_id"},
    "events": {"event_id", "session_id", "timestamp", "event_type", "product_id"},
    "sessions": {"session_id", "device"},
}

# Tables with user-entered names, which may contain line breaks.
FREE_TEXT_TABLES = ("customers", "products")

_VALIDATED_TABLES = ("customers", "orders")


class MissingColumnsError(Exception):
    """Raised when inputs lack required columns. ``missing`` lists them per table, sorted by name."""

    def __init__(self, missing: Mapping[str, list[str]]):
        qualified_names = (
            f"{table}.{name}" for table, names in missing.items() for name in names
        )
        super().__init__(f"Missing columns: {', '.join(qualified_names)}")
        self.missing = missing


@dataclass
class BatchStatus:
    """Progress of a run. ``failed_stage`` is one of ``STAGES``, or ``inputs`` for incomplete input."""

    completed: list[str] = field(default_factory=list)
    failed_stage: str | None = None
    gate_failures: Mapping[str, int] = field(default_factory=dict)
    reports: ReportJobResult | None = None

    def summary(self) -> dict:
        """Return the status as a plain dict for logging or notifications."""
        return {
            "status": "failure" if self.failed_stage else "success",
            "failed_stage": self.failed_stage,
            "completed": self.completed,
            "gate_failures": self.gate_failures,
            "kpis": self.reports.kpis if self.reports else {},
        }


class BatchFailedError(Exception):
    """Raised from the original error when a stage fails. ``status`` identifies the stage."""

    def __init__(self, status: BatchStatus, error: Exception):
        super().__init__(
            f"The daily batch failed at stage {status.failed_stage}: {error}"
        )
        self.status = status


@dataclass(frozen=True)
class DailyBatch:
    """Daily batch pipeline whose stages can be rerun independently.

    ``raw_dir`` contains a ``<table>.csv`` file or directory for each of the six tables. With
    ``strict``, the first failed validation check aborts the run. ``missing_tokens`` are
    strings to read as null, such as NA; by default only empty, unquoted fields are null.
    ``time_pattern`` is a Spark datetime pattern for timestamps not in YYYY-MM-DD HH:MM:SS format.
    ``multi_line`` lists the tables whose quoted fields may contain line breaks; files of the
    other tables can be split across tasks.

    A missing file, a header missing any of the ``REQUIRED_COLUMNS``, or inconsistent headers
    within a directory always fail the run before anything is written.
    """

    spark: SparkSession
    raw_dir: str
    clean_dir: str
    report_dir: str
    strict: bool = True
    missing_tokens: Sequence[str] = ()
    time_pattern: str | None = None
    multi_line: Collection[str] = FREE_TEXT_TABLES

    def run(
        self,
        stages: Sequence[str] | None = None,
        notify: Callable[[BatchStatus], None] | None = None,
    ) -> BatchStatus:
        """Run ``stages`` in pipeline order and pass the final status to ``notify``.

        By default all stages run, unless the last run stopped after validating and cleaning the
        same inputs, in which case only the report stage runs. Raises ``BatchFailedError`` on failure.
        """
        if unknown_stages := set(stages or ()) - set(STAGES):
            raise ValueError(
                f"Unknown stages {sorted(unknown_stages)}; choose from {STAGES}."
            )
        status = BatchStatus()
        stage = "inputs"
        try:
            text = self.read_delivery() if set(stages or STAGES) != {"report"} else {}
            pending_stages = sorted(
                stages or self._outstanding_stages(), key=STAGES.index
            )
            with ExitStack() as cache_stack:
                if {"validate", "clean"} <= set(pending_stages):
                    for table in _VALIDATED_TABLES:
                        cache_stack.enter_context(cached(text[table]))
                for stage in pending_stages:
                    if stage == "validate":
                        status.gate_failures = self.validate(text)
                    elif stage == "clean":
                        self.clean(text, validated="validate" in status.completed)
                    else:
                        status.reports = self.report()
                    status.completed.append(stage)
        except Exception as error:
            status.failed_stage = stage
            self._announce(status, notify)
            raise BatchFailedError(status, error) from error
        self._announce(status, notify)
        return status

    def read_delivery(self) -> dict[str, DataFrame]:
        """Read the six inputs as strings, checking that all files and required columns exist."""
        paths = map(self._raw_path, TABLES)
        if missing_paths := [
            path for path in paths if not files.exists(self.spark, path)
        ]:
            raise FileNotFoundError(f"Missing inputs: {', '.join(missing_paths)}")
        text = run_concurrently(self.spark, self._read_text, TABLES)
        missing_by_table = {
            table: REQUIRED_COLUMNS[table] - set(text[table].columns)
            for table in TABLES
        }
        if missing := {
            table: sorted(names) for table, names in missing_by_table.items() if names
        }:
            raise MissingColumnsError(missing)
        multi_file_tables = [
            table for table in TABLES if len(text[table].inputFiles()) > 1
        ]
        run_concurrently(
            self.spark,
            lambda table: self._check_parts(table, text[table]),
            multi_file_tables,
        )
        return text

    def validate(self, text: Mapping[str, DataFrame]) -> dict[str, int]:
        """Validate raw customers and orders, and return the failure count for each check."""
        failures = ValidationGate(
            text["customers"], text["orders"], from_text=True
        ).enforce(self.strict)
        for check_name, count in failures.items():
            if count:
                log.warning("Check %s has %d failure(s); going on.", check_name, count)
        return failures

    def clean(self, text: Mapping[str, DataFrame], validated: bool = False) -> None:
        """Overwrite the clean layer. A later run can resume from it only if ``validated`` is true."""
        input_fingerprint = self._delivery() if validated else None
        files.write_json_metadata(
            self.spark, self._progress_path, {"state": "cleaning"}
        )
        raw_tables = run_concurrently(
            self.spark, lambda table: self._typed(text[table], table), TABLES
        )
        store_clean_layer(self.spark, raw_tables, self.clean_dir)
        files.write_json_metadata(
            self.spark,
            self._progress_path,
            {"state": "cleaned", "from": input_fingerprint},
        )

    def report(self) -> ReportJobResult:
        """Rebuild the reports from the stored clean layer and log the KPIs."""
        if (
            files.read_json_metadata(self.spark, self._progress_path).get("state")
            == "cleaning"
        ):
            raise RuntimeError(
                "The clean layer is half replaced; run the clean stage again."
            )
        reports = run_reports(self.spark, self.clean_dir, self.report_dir)
        files.write_json_metadata(
            self.spark, self._progress_path, {"state": "reported"}
        )
        return reports

    def _outstanding_stages(self) -> Sequence[str]:
        saved_fingerprint = files.read_json_metadata(
            self.spark, self._progress_path
        ).get("from")
        return (
            ("report",)
            if saved_fingerprint and saved_fingerprint == self._delivery()
            else STAGES
        )

    def _delivery(self) -> dict:
        """Fingerprint the inputs by file size, mtime and batch options, as file names never change."""
        return {
            "files": files.compute_fingerprint(
                self.spark, *map(self._raw_path, TABLES)
            ),
            "strict": self.strict,
            "missing_tokens": list(self.missing_tokens),
            "time_pattern": self.time_pattern,
            "multi_line": sorted(self.multi_line),
        }

    def _read_text(self, table: str) -> DataFrame:
        path = self._raw_path(table)
        return read_csv_text(
            self.spark, path, self.missing_tokens, table in self.multi_line
        )

    def _check_parts(self, table: str, text: DataFrame) -> None:
        validate_header(
            self.spark, self._raw_path(table), text.columns, table in self.multi_line
        )

    def _typed(self, text: DataFrame, table: str) -> DataFrame:
        schema = (
            get_ingested_schema(table)
            if LOADED_AT in text.columns
            else TABLE_SCHEMAS[table]
        )
        return parse_timestamps(
            conform_to_schema(text, schema),
            CLEANING_SPECS[table].timestamps,
            self.time_pattern,
        )

    def _raw_path(self, table: str) -> str:
        return f"{self.raw_dir}/{table}.csv"

    @property
    def _progress_path(self) -> str:
        return f"{self.clean_dir}/_progress.json"

    @staticmethod
    def _announce(
        status: BatchStatus, notify: Callable[[BatchStatus], None] | None
    ) -> None:
        level = logging.ERROR if status.failed_stage else logging.INFO
        log.log(level, "Daily batch: %s", status.summary())
        if notify:
            notify(status)


def run_daily_batch(
    spark: SparkSession, raw_dir: str, clean_dir: str, report_dir: str, **options
) -> BatchStatus:
    """Run or resume a ``DailyBatch``. Nothing is written if input checks or validation abort it."""
    return DailyBatch(spark, raw_dir, clean_dir, report_dir, **options).run()
