"""Recommend products from customers' purchase history.

Co-purchased products are grouped into clusters (the ``family`` column). A customer's affinity for a
cluster is its share of the products they own. A product's score is that affinity times its share of
the cluster's buyers, plus a multiple of its share of all buyers.

Every purchase is used and produces a fixed number of rows: no step generates product pairs within
an order or a customer.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.columns import is_known_id
from tillworks.functions.times import DateTimeLike
from tillworks.operators.cleaning import drop_missing, filter_time_range
from tillworks.operators.frames import union_all
from tillworks.operators.ordering import top_n_per_group, with_running_totals
from tillworks.operators.skew import prepare_for_skew_join
from tillworks.session import ROWS_PER_TASK, estimate_num_partitions
from tillworks.workspace import materialize, spill, temporary_spills

_POPULARITY_WEIGHT = 4.0

# A cluster must get this many times the votes expected by chance. Otherwise the best sellers,
# which appear in every kind of order, would merge the whole catalogue into one cluster.
_RESOLUTION = 3.0


def purchase_history(
    orders: DataFrame,
    items: DataFrame,
    start: DateTimeLike | None = None,
    end: DateTimeLike | None = None,
) -> DataFrame:
    """Return the distinct (order, customer, product) rows for known customers in a time range."""
    period_orders = filter_time_range(orders, "order_time", start, end).filter(
        is_known_id("customer_id")
    )
    order_products = (
        drop_missing(items, ["product_id"]).select("order_id", "product_id").distinct()
    )
    return (
        period_orders.select("order_id", "customer_id")
        .distinct()
        .join(order_products, "order_id")
    )


def recommend(
    history: DataFrame,
    n: int = 10,
    lane_size: int = 10_000,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Return each customer's top ``n`` products among those bought only by other customers.

    The result is exact over the whole catalogue. Within a cluster, and outside a customer's
    clusters, scores follow popularity, so if they own h products of a ranked list, only its first
    n + h are candidates. Long lists are split into buckets of ``lane_size``, and each task ranks
    about ``rows_per_task`` candidates. Neither setting affects the result.
    """
    history = materialize(history)
    customer_products = materialize(
        history.select("customer_id", "product_id").distinct()
    )
    popularity = materialize(_product_popularity(customer_products))
    clusters = cluster_products(
        history.select("order_id", "product_id").distinct(), popularity
    )
    catalogue = materialize(
        with_running_totals(
            popularity.join(clusters, "product_id"),
            order=[F.asc("family"), F.asc("place")],
            totals={"seat": F.lit(1)},
        )
    )
    cluster_stats = catalogue.groupBy("family").agg(
        F.min("seat").alias("first"),
        F.max("seat").alias("last"),
        F.sum("buyers").alias("buyers"),
    )
    customers = customer_products.groupBy("customer_id").agg(
        F.count("*").alias("owned")
    )
    affinities = (
        customer_products.join(clusters, "product_id")
        .groupBy("customer_id", "family")
        .agg(F.count("*").alias("in_family"))
        .join(prepare_for_skew_join(customers), "customer_id")
        .join(prepare_for_skew_join(cluster_stats), "family")
        .withColumn("per_buyer", F.col("in_family") / F.col("owned") / F.col("buyers"))
    )

    def generate_candidates(
        df: DataFrame, index_col: str, first: Column, last: Column
    ) -> DataFrame:
        bucket_start = F.explode(
            F.sequence(first, last, F.lit(lane_size).cast("bigint"))
        )
        indices = F.explode(
            F.sequence("lane", F.least(F.col("lane") + lane_size - 1, last))
        )
        score = F.col("buyers") * (
            F.col("per_buyer") + _POPULARITY_WEIGHT / F.col("purchases")
        )
        return (
            df.withColumn("lane", bucket_start)
            .repartition("customer_id", "lane")
            .select("customer_id", "owned", "per_buyer", indices.alias(index_col))
            # A shuffle hash join on the catalogue avoids sorting the much larger candidate side.
            .join(catalogue.hint("shuffle_hash"), index_col)
            .select("customer_id", "owned", "product_id", score.alias("score"), "place")
        )

    last_index = F.least(F.col("first") + F.col("in_family") + n - 1, "last")
    zero_affinities = customers.withColumn("per_buyer", F.lit(0.0))
    null_scores = dict.fromkeys(["score", "place"], F.lit(None))
    candidates = [
        generate_candidates(affinities, "seat", F.col("first"), last_index),
        generate_candidates(zero_affinities, "place", F.lit(1), F.col("owned") + n),
        customer_products.join(
            prepare_for_skew_join(customers), "customer_id"
        ).withColumns(null_scores),
    ]
    # Most customers have one bucket, so the task that merges their candidates emits only n rows.
    bucket = F.pmod(F.xxhash64("product_id"), F.ceil(F.col("owned") / lane_size))
    num_partitions = estimate_num_partitions(
        history.sparkSession, customer_products.count() * (n + 3), rows_per_task
    )
    is_owned = F.bool_or(F.isnull("score"))
    scored = (
        union_all(candidates)
        .withColumn("lane", bucket)
        .repartition(num_partitions, "customer_id", "lane")
        .groupBy("customer_id", "lane", "product_id")
        .agg(
            F.max("score").alias("score"),
            F.max("place").alias("place"),
            is_owned.alias("has_it"),
        )
        .filter(~F.col("has_it"))
    )
    top_n = top_n_per_group(
        scored, ["customer_id"], [F.desc("score"), F.asc("place")], n, "rec_rank"
    )
    return top_n.select("customer_id", "rec_rank", "product_id", "score")


def cluster_products(
    order_lines: DataFrame, popularity: DataFrame, iterations: int = 4
) -> DataFrame:
    """Assign each product a cluster (``family``) by label propagation over distinct ``order_lines``.

    Every product starts in its own cluster, labelled by its rank (``place``) in ``popularity`` so
    that ties go to the more popular. In each iteration it joins the cluster its lines vote for.
    """
    multi_item_orders = (
        order_lines.groupBy("order_id").count().filter(F.col("count") > 1)
    )
    order_lines = materialize(
        order_lines.join(prepare_for_skew_join(multi_item_orders), "order_id", "semi")
    )
    total_votes = max(order_lines.count(), 1)
    votes_cast = order_lines.groupBy("product_id").agg(F.count("*").alias("cast"))
    excess_votes = (
        F.col("votes") - _RESOLUTION * F.col("cast") * F.col("received") / total_votes
    )
    with temporary_spills(order_lines.sparkSession) as spill_temp:
        clusters = spill_temp(
            popularity.select("product_id", F.col("place").alias("family"))
        )
        for iteration in range(iterations):
            votes = spill_temp(
                _label_votes(
                    order_lines.join(clusters, "product_id"),
                    may_stand_alone=iteration == 0,
                )
            )
            votes_received = votes.groupBy("choice").agg(
                F.sum("votes").alias("received")
            )
            best_labels = (
                votes.join(prepare_for_skew_join(votes_received), "choice")
                .join(prepare_for_skew_join(votes_cast), "product_id")
                .groupBy("product_id")
                .agg(
                    F.min_by("choice", F.struct(-excess_votes, "choice")).alias(
                        "choice"
                    )
                )
            )
            joined = clusters.join(best_labels, "product_id", "left")
            new_label = F.coalesce("choice", "family").alias("family")
            clusters = spill_temp(joined.select("product_id", new_label))
        return spill(clusters)


def _label_votes(order_lines: DataFrame, may_stand_alone: bool) -> DataFrame:
    """Count votes per product and label. Each line votes for the most common label in its order.

    Once clusters have formed (``may_stand_alone`` is false), a line whose label ranks first only on
    a tie of single lines votes for the runner-up. Otherwise a popular product could never move.
    """
    label_counts = order_lines.groupBy("order_id", "family").agg(
        F.count("*").alias("lines")
    )
    top_labels = (
        top_n_per_group(
            label_counts, ["order_id"], [F.desc("lines"), F.asc("family")], 2, "rank"
        )
        .groupBy("order_id")
        .agg(
            F.min_by("family", "rank").alias("leader"),
            F.max_by("family", "rank").alias("runner_up"),
            (F.max("lines") == 1).alias("all_tied"),
        )
    )
    use_runner_up = (
        F.lit(not may_stand_alone)
        & F.col("all_tied")
        & (F.col("family") == F.col("leader"))
    )
    voted_label = F.when(use_runner_up, F.col("runner_up")).otherwise(F.col("leader"))
    return (
        order_lines.join(prepare_for_skew_join(top_labels), "order_id")
        .groupBy("product_id", voted_label.alias("choice"))
        .agg(F.count("*").alias("votes"))
    )


def _product_popularity(customer_products: DataFrame) -> DataFrame:
    """Return each product's ``buyers`` count, its rank (``place``) and the total ``purchases``."""
    ranked = with_running_totals(
        customer_products.groupBy("product_id").agg(F.count("*").alias("buyers")),
        order=[F.desc("buyers"), F.asc("product_id")],
        totals={"place": F.lit(1), "so_far": F.col("buyers")},
    )
    total_purchases = F.col("so_far_overall").alias("purchases")
    return ranked.select("product_id", "buyers", "place", total_purchases)
