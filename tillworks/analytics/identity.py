"""Identity resolution: find accounts that belong to the same person."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.cleaning import drop_missing
from tillworks.operators.graph import connected_components
from tillworks.operators.skew import salted_join, prepare_for_skew_join

# Email addresses shared by many unrelated accounts.
PLACEHOLDER_EMAILS = ("", "guest@shop.example")


def identity_clusters(
    customers: DataFrame, placeholders: Sequence[str] = PLACEHOLDER_EMAILS
) -> DataFrame:
    """Cluster customer ids that are linked, directly or transitively, by shared email addresses.

    Returns one row per id, with its cluster's minimum id and size. Emails are trimmed and
    lowercased before matching. Each account is linked only to the minimum id with the same email,
    so an email shared by n accounts produces n edges rather than n squared.
    """
    accounts = drop_missing(customers, ["customer_id"])
    account_emails = accounts.select(
        F.col("customer_id").alias("dst"), F.lower(F.trim("email")).alias("email")
    ).filter(~F.col("email").isin(*placeholders))
    shared_emails = (
        account_emails.groupBy("email")
        .agg(F.min("dst").alias("src"), F.max("dst").alias("largest"))
        .filter(F.col("src") < F.col("largest"))
    )
    components = connected_components(
        salted_join(account_emails, shared_emails, "email").select("src", "dst")
    )
    clusters = components.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    cluster_members = components.join(prepare_for_skew_join(clusters), "component")
    return (
        accounts.select("customer_id")
        .distinct()
        .join(cluster_members, F.col("customer_id") == F.col("node"), "left")
        .select(
            "customer_id",
            F.coalesce("cluster_id", "customer_id").alias("cluster_id"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )
