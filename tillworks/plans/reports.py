"""The daily reports and KPIs, rebuilt from the stored clean layer."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.analytics import clickstream, customers, products, sales
from tillworks.operators.frames import (
    literal_frame,
    make_struct,
    union_all,
    union_with_label,
)
from tillworks.plans.clean_layer import read_clean_layer
from tillworks.session import run_concurrently
from tillworks.sources.parquet import write_parquet
from tillworks.workspace import materialize

log = logging.getLogger(__name__)

SALES_TABLES = ("orders", "order_items", "products")
CLICKSTREAM_TABLES = ("events", "sessions")

# Maps each stored report to its (dimension column, metric column).
REPORTS = {
    "daily_sales": ("date", "daily_sales"),
    "customer_lifetime_value": ("customer_id", "lifetime_value"),
    "category_order_revenue": ("category", "category_revenue"),
    "most_viewed_products": ("product_id", "views"),
    "device_traffic": ("device", "traffic_pct"),
}

# Maps each single-row result to the column that is logged as its KPI.
KPIS = {
    "repeat_customer_rate": "repeat_customer_percentage",
    "session_count": "total_sessions",
    "bounce_rate": "bounce_rate",
}


@dataclass(frozen=True)
class ReportJobResult:
    """Output of a report job: the ``stored`` reports, read back after writing, and the ``kpis``."""

    stored: Mapping[str, DataFrame]
    kpis: Mapping[str, float | None]

    def long_form(self) -> DataFrame:
        """Return all results as (``report``, ``item``, ``value``) rows; KPIs use the item ``all``."""
        metrics_by_report = {}
        for name, df in self.stored.items():
            dimension_col, metric_col = REPORTS[name]
            metrics_by_report[name] = df.select(
                F.col(dimension_col).cast("string").alias("item"),
                F.col(metric_col).cast("double").alias("value"),
            )
        reports_df = union_with_label("report", metrics_by_report)
        kpi_rows = (
            make_struct(report=name, item="all", value=F.lit(value).cast("double"))
            for name, value in self.kpis.items()
        )
        return union_all([reports_df, literal_frame(reports_df.sparkSession, kpi_rows)])


def report_path(report_dir: str, report: str) -> str:
    """Return the output path of a report."""
    return f"{report_dir}/{report}.parquet"


def sales_reports(clean_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the three sales reports and the repeat-customer KPI."""
    orders = clean_tables["orders"]
    return {
        "daily_sales": sales.daily_sales(orders),
        "customer_lifetime_value": customers.customer_lifetime_value(orders),
        "category_order_revenue": products.category_order_revenue(
            orders, clean_tables["order_items"], clean_tables["products"]
        ),
        "repeat_customer_rate": customers.repeat_customer_rate(orders),
    }


def clickstream_reports(clean_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build two traffic reports and two session KPIs, aggregating events by session only once."""
    session_sizes_df = materialize(clickstream.session_sizes(clean_tables["events"]))
    bounce_rate_df = clickstream.bounce_rate(session_sizes_df)
    return {
        "most_viewed_products": clickstream.most_viewed_products(
            clean_tables["events"]
        ),
        "device_traffic": clickstream.device_traffic(
            session_sizes_df, clean_tables["sessions"]
        ),
        "session_count": bounce_rate_df.select("total_sessions"),
        "bounce_rate": bounce_rate_df,
    }


def build_reports(clean_tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build all five reports and three KPIs."""
    return sales_reports(clean_tables) | clickstream_reports(clean_tables)


def run_sales_reports(
    spark: SparkSession, clean_dir: str, report_dir: str
) -> ReportJobResult:
    """Overwrite the sales reports and log the repeat-customer percentage."""
    clean_tables = read_clean_layer(spark, clean_dir, SALES_TABLES)
    return _publish(spark, sales_reports(clean_tables), report_dir)


def run_clickstream_reports(
    spark: SparkSession, clean_dir: str, report_dir: str
) -> ReportJobResult:
    """Overwrite the traffic reports and log the session count and bounce rate."""
    clean_tables = read_clean_layer(spark, clean_dir, CLICKSTREAM_TABLES)
    return _publish(spark, clickstream_reports(clean_tables), report_dir)


def run_reports(
    spark: SparkSession, clean_dir: str, report_dir: str
) -> ReportJobResult:
    """Overwrite all five reports and log all three KPIs."""
    clean_tables = read_clean_layer(spark, clean_dir, SALES_TABLES + CLICKSTREAM_TABLES)
    return _publish(spark, build_reports(clean_tables), report_dir)


def _publish(
    spark: SparkSession, results: Mapping[str, DataFrame], report_dir: str
) -> ReportJobResult:
    def publish_result(name: str):
        if name in REPORTS:
            return write_parquet(results[name], report_path(report_dir, name))
        value = results[name].first()[KPIS[name]]
        log.info("KPI %s: %s", name, value)
        return value

    published = run_concurrently(spark, publish_result, results)
    return ReportJobResult(
        stored={name: published[name] for name in published if name in REPORTS},
        kpis={name: published[name] for name in published if name in KPIS},
    )
