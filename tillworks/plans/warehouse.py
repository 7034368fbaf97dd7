"""The warehouse: four staging views, five intermediate views and four materialized marts."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.analytics import customers, products, sales
from tillworks.operators.frames import (
    literal_frame,
    make_struct,
    union_all,
    union_with_label,
)
from tillworks.operators.staging import STAGED_COLUMNS
from tillworks.plans import warehouse_views as views
from tillworks.plans.incremental import RollingAverageMart
from tillworks.plans.warehouse_docs import DESCRIPTIONS
from tillworks.quality.checks import Check, Relationship, RowCheck, run_check_suite
from tillworks.quality.rules import MODEL_CHECKS
from tillworks.session import run_concurrently
from tillworks.sources.catalog import Catalog, build_data_dictionary, read_table

SOURCES = ("customers", "orders", "order_items", "products")
LAYERS = ("staging", "intermediate", "marts")


@dataclass(frozen=True)
class Model:
    """A warehouse model built from ``inputs``, which are sources or models in upstream layers.

    ``definition`` is a SQL query for an intermediate view, or a function of the inputs for a table.
    """

    layer: str
    materialized: str
    inputs: tuple[str, ...]
    definition: str | Callable[..., DataFrame] | None = None


def _intermediate_model(query: str, *inputs: str) -> Model:
    return Model("intermediate", "view", inputs, query)


def _mart_model(transform: Callable[..., DataFrame], *inputs: str) -> Model:
    return Model("marts", "table", inputs, transform)


MODELS = {
    **{
        f"stg_{source}": Model("staging", "view", (source,))
        for source in STAGED_COLUMNS
    },
    "int_customer_revenue": _intermediate_model(views.CUSTOMER_REVENUE, "stg_orders"),
    "int_monthly_sales": _intermediate_model(views.MONTHLY_SALES, "stg_orders"),
    "int_consecutive_month_customers": _intermediate_model(
        views.CONSECUTIVE_MONTH_CUSTOMERS, "stg_orders"
    ),
    "int_products_never_ordered": _intermediate_model(
        views.PRODUCTS_NEVER_ORDERED, "stg_products", "stg_order_items"
    ),
    "int_category_revenue": _intermediate_model(
        views.CATEGORY_REVENUE, "stg_products", "order_items"
    ),
    "mart_rank_customers": _mart_model(
        customers.rank_customers, "int_customer_revenue"
    ),
    "mart_running_total_sales_month": _mart_model(
        sales.running_monthly_sales, "int_monthly_sales"
    ),
    "mart_highest_selling_product": _mart_model(
        products.top_product_per_category, "stg_products", "order_items"
    ),
    # Reads directly from the source so that the lookback filter can be pushed down to the scan.
    "mart_rolling_average_seven_days": Model("marts", "incremental", ("orders",)),
}


def list_layer_models(layer: str) -> list[str]:
    """Return the names of the models in ``layer``."""
    return [name for name, model in MODELS.items() if model.layer == layer]


def qualify_source_names(schema: str) -> dict[str, str]:
    """Map each source to its qualified catalog name, ``<schema>.<source>``."""
    return {source: f"{schema}.{source}" for source in SOURCES}


def describe_warehouse(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Build a data dictionary for all models, labeled by ``layer``, using only the catalog."""

    def describe_layer(layer: str) -> DataFrame:
        return union_all(
            build_data_dictionary(spark, f"{prefix}{layer}.{name}")
            for name in list_layer_models(layer)
        )

    return union_with_label("layer", run_concurrently(spark, describe_layer, LAYERS))


class Warehouse:
    """Builds the models from catalog tables and runs their data quality checks.

    ``sources`` maps each of ``SOURCES`` to the name of a table or persistent view. Each model is
    published with its descriptions as ``<prefix><layer>.<model>``; mart data files are stored
    under ``location``. With ``strict``, a value that staging cannot cast fails the build.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        sources: Mapping[str, str],
        prefix: str = "",
        strict: bool = True,
    ):
        self.spark = spark
        self.sources = sources
        self.strict = strict
        self.schemas = {
            layer: Catalog(spark, location, prefix + layer) for layer in LAYERS
        }
        self.published: dict[str, DataFrame] = {}

    def name(self, model: str) -> str:
        """Return the catalog name of a model or source, usable from any session."""
        if model in SOURCES:
            return self.sources[model]
        return self.schemas[MODELS[model].layer].name(model)

    def build(
        self, select: Iterable[str] = MODELS, full_refresh: bool = False
    ) -> "Warehouse":
        """Build the selected models and their upstream dependencies, layer by layer.

        Each model is replaced or upserted, so it is safe to rerun a build, even an interrupted one.
        """
        required_models = _with_upstream_models(select)
        for layer in LAYERS:
            layer_models = [
                name for name in list_layer_models(layer) if name in required_models
            ]
            self.published |= run_concurrently(
                self.spark, lambda name: self._publish(name, full_refresh), layer_models
            )
        return self

    def check(self, select: Iterable[str] = MODELS) -> DataFrame:
        """Return failure counts per check for the selected models, building them first if needed."""
        return self._count_failures({name: MODEL_CHECKS[name] for name in select})

    def summary(self) -> DataFrame:
        """Return each built model's layer, materialization, row count and total check failures."""
        # An always-failing check yields the row count in the same pass as the real checks.
        row_count_check = RowCheck("*", "row_count", lambda _: F.lit(True))
        checks_by_model = {
            name: [row_count_check, *MODEL_CHECKS[name]] for name in self.published
        }
        is_row_count = F.col("check_name") == row_count_check.name
        totals_df = (
            self._count_failures(checks_by_model)
            .groupBy("model")
            .agg(
                F.sum(F.when(is_row_count, F.col("failures"))).alias("row_count"),
                F.sum(F.when(~is_row_count, F.col("failures"))).alias("failures"),
            )
        )
        metadata_rows = (
            make_struct(
                model=name,
                layer=MODELS[name].layer,
                materialized=MODELS[name].materialized,
            )
            for name in checks_by_model
        )
        return literal_frame(self.spark, metadata_rows).join(totals_df, "model")

    def _publish(self, name: str, full_refresh: bool) -> DataFrame:
        model = MODELS[name]
        description = DESCRIPTIONS[name]
        schema = self.schemas[model.layer]
        input_names = {ref: self.name(ref) for ref in model.inputs}
        if model.layer == "intermediate":
            return schema.publish_view(
                model.definition.format(**input_names), name, description
            )
        input_dfs = [
            read_table(self.spark, input_name) for input_name in input_names.values()
        ]
        if model.layer == "staging":
            (source,), (raw_df,) = model.inputs, input_dfs
            select_exprs = STAGED_COLUMNS[source](raw_df, self.strict)
            if self.strict:
                # Views cast lazily, so force a full scan to surface cast errors before publishing.
                raw_df.selectExpr(*select_exprs).write.format("noop").mode(
                    "overwrite"
                ).save()
            query = f"SELECT {', '.join(select_exprs)} FROM {input_names[source]}"
            return schema.publish_view(query, name, description)
        if model.materialized == "incremental":
            mart = RollingAverageMart(self.spark, schema.path(name), number_runs=False)
            mart.refresh(*input_dfs, full=full_refresh)
            compacted_dir = mart.table.compact()
            return schema.register_columns(
                name, compacted_dir, mart.table.schema, description
            )
        return schema.publish_table(model.definition(*input_dfs), name, description)

    def _count_failures(self, checks_by_model: Mapping[str, list[Check]]) -> DataFrame:
        parent_models = {
            check.parent
            for checks in checks_by_model.values()
            for check in checks
            if isinstance(check, Relationship)
        }
        self.build((parent_models | set(checks_by_model)) - set(self.published))
        return run_check_suite(self.published, checks_by_model)


def _with_upstream_models(names: Iterable[str]) -> set[str]:
    models = {name for name in names if name not in SOURCES}
    return models.union(
        *(_with_upstream_models(MODELS[name].inputs) for name in models)
    )
