"""Ingest the CSV files delivered by franchise stores."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.schemas import TABLE_SCHEMAS
from tillworks.sources.csv_drops import parse_records
from tillworks.sources.parquet import write_parquet

# Schemas of the datasets that the stores deliver.
LANDING_SCHEMAS = {
    dataset: TABLE_SCHEMAS[dataset] for dataset in ("customers", "orders")
}


@dataclass(frozen=True)
class IngestResult:
    """Ingested records: ``accepted`` rows in the declared schema, ``rejected`` rows as text."""

    accepted: DataFrame
    rejected: DataFrame


def ingest_csv_files(
    files_df: DataFrame, dataset: str, output_dir: str
) -> IngestResult:
    """Parse a dataset's files once and overwrite ``output_dir`` with their records.

    Records with more fields than their header go to the ``outcome=rejected`` partition, along
    with their file ID and record number, so that the store can be asked to resend them.
    """
    parsed_df = parse_records(
        files_df.filter(F.col("dataset") == dataset), LANDING_SCHEMAS[dataset]
    )
    outcome = F.when(F.col("rejected").isNull(), "accepted").otherwise("rejected")
    stored_df = write_parquet(
        parsed_df.withColumn("outcome", outcome), output_dir, "outcome"
    )
    return IngestResult(
        accepted=stored_df.filter(F.col("outcome") == "accepted").select(
            "file_id", *LANDING_SCHEMAS[dataset].names
        ),
        rejected=stored_df.filter(F.col("outcome") == "rejected").select(
            "file_id", "record_number", F.col("rejected").alias("record")
        ),
    )
