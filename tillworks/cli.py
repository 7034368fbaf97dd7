"""Run the shop's data jobs. The exit status is 0 on success and 1 if a job or its checks failed."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillworks.functions.fields import MISSING_TOKENS
from tillworks.plans.clean_layer import export_clean_layer
from tillworks.plans.csv_intake import LANDING_SCHEMAS, ingest_csv_files
from tillworks.plans.customer_history import CustomerHistory
from tillworks.plans.daily_batch import (
    FREE_TEXT_TABLES,
    STAGES,
    BatchFailedError,
    DailyBatch,
)
from tillworks.plans.incremental import CustomerRevenueSummary, OrderStore
from tillworks.plans.reports import (
    run_clickstream_reports,
    run_reports,
    run_sales_reports,
)
from tillworks.plans.warehouse import MODELS, SOURCES, Warehouse, qualify_source_names
from tillworks.quality.freshness import source_freshness
from tillworks.quality.raw import ValidationFailedError
from tillworks.queries.inputs import register_sources, read_raw, read_raw_tables
from tillworks.queries.listing import QUERIES
from tillworks.schemas import TABLES
from tillworks.session import build_session
from tillworks.sources.catalog import read_table
from tillworks.sources.csv_drops import read_drop_folder, schema_violations
from tillworks.sources.parquet import read_parquet, write_parquet
from tillworks.sources.sharding import DateSharding, IdBlockSharding
from tillworks.streaming.events import EventCleaningJob, HourlyTopProductsJob
from tillworks.streaming.job import StreamJob, read_table_stream
from tillworks.streaming.orders import (
    CurrentOrdersJob,
    DailySalesJob,
    OrderLineEnrichmentJob,
    OrderQuarantineJob,
)
from tillworks.streaming.visits import SessionVisitsJob

log = logging.getLogger(__name__)

REPORT_JOBS = {
    "all": run_reports,
    "sales": run_sales_reports,
    "clickstream": run_clickstream_reports,
}


class _StreamSpec(NamedTuple):
    """A streaming job with its optional sharding strategy and lookup table."""

    job: type[StreamJob]
    sharding: type[DateSharding | IdBlockSharding] | None
    lookup: str | None = None


STREAMS = {
    "clean-events": _StreamSpec(EventCleaningJob, DateSharding),
    "hourly-top-products": _StreamSpec(HourlyTopProductsJob, DateSharding),
    "session-visits": _StreamSpec(SessionVisitsJob, IdBlockSharding, "sessions"),
    "order-quarantine": _StreamSpec(OrderQuarantineJob, None, "customers"),
    "daily-sales": _StreamSpec(DailySalesJob, DateSharding),
    "current-orders": _StreamSpec(CurrentOrdersJob, IdBlockSharding),
    "enriched-order-lines": _StreamSpec(OrderLineEnrichmentJob, IdBlockSharding),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{inspect.getdoc(query).splitlines()[0]}")
        return 0
    if args.command == "stream" and STREAMS[args.job].lookup and not args.data_dir:
        parser.error(f"{args.job} needs --data-dir for its {STREAMS[args.job].lookup}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillworks").setLevel(logging.INFO)
    return 0 if args.run(build_session(), args) else 1


def _run_daily_batch(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Validate and clean six raw CSV inputs, and rebuild the reports and KPIs."""
    batch = DailyBatch(
        spark,
        args.raw_dir,
        args.clean_dir,
        args.report_dir,
        strict=not args.report_only,
        missing_tokens=MISSING_TOKENS if args.na_is_missing else (),
        time_pattern=args.time_pattern,
        multi_line=args.multi_line,
    )
    try:
        batch.run(args.stages, notify=lambda status: _print_json(status.summary()))
    except BatchFailedError as error:
        if isinstance(error.__cause__, ValidationFailedError):
            log.error("%s", error)
            error.__cause__.offending_rows.show()
        else:
            log.exception("%s", error)
        return False
    return True


def _export_clean(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Clean the six Parquet extracts and export each as CSV and as Parquet."""
    _print_summary(
        export_clean_layer(
            spark, read_raw_tables(spark, args.data_dir, *TABLES), args.clean_dir
        )
    )
    return True


def _rebuild_reports(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Rebuild reports from the stored clean layer, and print their KPIs."""
    _print_json(REPORT_JOBS[args.only](spark, args.clean_dir, args.report_dir).kpis)
    return True


def _upsert_orders(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Upsert a Parquet load of new and corrected orders into a stored table."""
    store = OrderStore(spark, args.table_dir, IdBlockSharding(args.shard_size))
    store.apply(read_parquet(spark, args.load_dir))
    if args.compact:
        store.table.compact()
    return True


def _add_revenue(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Apply a Parquet load of orders to the customer revenue summary, unless already applied."""
    return _apply_incremental_load(
        CustomerRevenueSummary(spark, args.table_dir, IdBlockSharding(args.shard_size)),
        args,
    )


def _update_customer_history(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Apply a Parquet load of customers to the customer history table, unless already applied."""
    return _apply_incremental_load(
        CustomerHistory(spark, args.table_dir, IdBlockSharding(args.shard_size)), args
    )


def _apply_incremental_load(
    target: CustomerRevenueSummary | CustomerHistory, args: argparse.Namespace
) -> bool:
    target.add_load(args.load_id, read_parquet(target.table.spark, args.load_dir))
    if args.compact:
        target.table.compact()
    return True


def _build_warehouse(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Build and publish the warehouse models, and run their checks."""
    if args.source_schema:
        sources = qualify_source_names(args.source_schema)
    else:
        sources = register_sources(spark, args.data_dir, prefix=args.schema_prefix)
    warehouse = Warehouse(
        spark, args.warehouse_dir, sources, args.schema_prefix, not args.lenient
    )
    rows = _print_summary(
        warehouse.build(args.select or MODELS, args.full_refresh).summary()
    )
    return not (args.fail_on_checks and any(row["failures"] for row in rows))


def _check_freshness(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Check the freshness of each warehouse source based on the age of its latest row."""
    if args.source_schema:
        table_names = qualify_source_names(args.source_schema)
        sources = {
            source: read_table(spark, name) for source, name in table_names.items()
        }
    else:
        sources = read_raw_tables(spark, args.data_dir, *SOURCES)
    rows = _print_summary(
        source_freshness(sources, args.as_of, args.warn_hours, args.error_hours)
    )
    return all(row["status"] != "error" for row in rows)


def _ingest_csv_files(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Ingest the stores' CSV files into the declared schemas, and record schema violations."""
    files = read_drop_folder(spark, args.drop_dir)
    write_parquet(files.drop("content"), f"{args.output_dir}/files")
    write_parquet(
        schema_violations(files, LANDING_SCHEMAS), f"{args.output_dir}/violations"
    )
    for dataset in LANDING_SCHEMAS:
        result = ingest_csv_files(files, dataset, f"{args.output_dir}/{dataset}")
        accepted_count = result.accepted.count()
        rejected_count = result.rejected.count()
        _print_json(
            {"dataset": dataset, "accepted": accepted_count, "rejected": rejected_count}
        )
    return True


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Start or resume a streaming job on the files under LANDING_DIR/<table>."""
    spec, options = STREAMS[args.job], {}
    if spec.lookup:
        options[spec.lookup] = read_raw(spark, args.data_dir, spec.lookup)
    if spec.sharding and args.shard_size:
        options["sharding"] = spec.sharding(args.shard_size)
    job = spec.job(spark, args.job_dir, **options)
    input_streams = (
        read_table_stream(
            spark, f"{args.landing_dir}/{table}", table, args.files_per_batch
        )
        for table in job.tables
    )
    job.start(*input_streams, interval=args.interval).awaitTermination()
    if args.compact:
        job.compact()
    return True


def _run_query(spark: SparkSession, args: argparse.Namespace) -> bool:
    """Run one of the listed queries, and store its result or show its first rows."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output:
        write_parquet(result, args.output)
    else:
        result.show()
    return True


def _print_summary(summary: DataFrame) -> list[dict]:
    """Collect, print and return a summary with one row per table or model."""
    rows = [row.asDict() for row in summary.collect()]
    for row in rows:
        _print_json(row)
    return rows


def _print_json(values: dict) -> None:
    print(json.dumps(values, default=str))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillworks", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *dir_names: str, reads_sources: bool = False
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for dir_name in dir_names:
            subparser.add_argument(f"--{dir_name}-dir", required=True)
        if reads_sources:
            source_group = subparser.add_mutually_exclusive_group(required=True)
            source_group.add_argument("--data-dir")
            source_group.add_argument(
                "--source-schema", help=f"holds the tables {', '.join(SOURCES)}"
            )
        return subparser.add_argument

    compact_kwargs = {
        "action": "store_true",
        "help": "afterwards, fold all changes into a new base",
    }

    add_argument = add_command(
        "daily-batch", _run_daily_batch, "raw", "clean", "report"
    )
    add_argument("--stages", nargs="+", choices=STAGES, help="run only these stages")
    add_argument(
        "--report-only",
        action="store_true",
        help="go on although the gate finds failures",
    )
    add_argument(
        "--na-is-missing",
        action="store_true",
        help="read text like NA or null as missing",
    )
    add_argument(
        "--time-pattern", help='how times are written, such as "dd/MM/yyyy HH:mm"'
    )
    add_argument(
        "--multi-line",
        nargs="*",
        choices=TABLES,
        default=FREE_TEXT_TABLES,
        help="the tables with line breaks in quoted fields; default: customers products",
    )

    add_command("export-clean", _export_clean, "data", "clean")

    add_argument = add_command("reports", _rebuild_reports, "clean", "report")
    add_argument("--only", choices=REPORT_JOBS, default="all")

    for name, handler in [
        ("upsert-orders", _upsert_orders),
        ("add-revenue", _add_revenue),
        ("track-customers", _update_customer_history),
    ]:
        add_argument = add_command(name, handler, "load", "table")
        if handler is not _upsert_orders:
            add_argument("--load-id", type=int, required=True)
        add_argument(
            "--shard-size",
            type=int,
            default=IdBlockSharding.block_size,
            help="ids per shard",
        )
        add_argument("--compact", **compact_kwargs)

    add_argument = add_command(
        "warehouse", _build_warehouse, "warehouse", reads_sources=True
    )
    add_argument(
        "--schema-prefix",
        default="tillworks_",
        help="goes before the name of each layer",
    )
    add_argument(
        "--select",
        nargs="+",
        choices=MODELS,
        metavar="MODEL",
        help="these and their inputs",
    )
    add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the incremental mart in full",
    )
    add_argument(
        "--lenient",
        action="store_true",
        help="stage values that do not convert as null",
    )
    add_argument(
        "--fail-on-checks",
        action="store_true",
        help="exit with 1 if any check has failures",
    )

    add_argument = add_command("freshness", _check_freshness, reads_sources=True)
    add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="default: now",
    )
    add_argument("--warn-hours", type=float, default=24)
    add_argument("--error-hours", type=float, default=48)

    add_command("ingest-drops", _ingest_csv_files, "drop", "output")

    add_argument = add_command("stream", _run_stream, "landing", "job")
    add_argument("job", choices=STREAMS)
    add_argument(
        "--data-dir", help="the extracts, for a job that looks up customers or sessions"
    )
    add_argument(
        "--interval", help='keep running, with a batch every, say, "5 minutes"'
    )
    add_argument("--files-per-batch", type=int)
    add_argument(
        "--shard-size",
        type=int,
        help="days or ids per shard; keep it the same on every run",
    )
    add_argument("--compact", **compact_kwargs)

    add_argument = add_command("query", _run_query, "data")
    add_argument("name", choices=QUERIES, metavar="NAME")
    add_argument("--output", help="replace this Parquet dataset with the result")

    subparsers.add_parser("list", help="List the queries.")
    return parser
