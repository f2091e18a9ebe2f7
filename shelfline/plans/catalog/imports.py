"""Ingest external records: legacy CSV exports and caller-supplied JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.schemas import CATALOG_COLUMNS
from shelfline.session import default_output_dir, materialize
from shelfline.sinks.csv_exports import write_export
from shelfline.sinks.tables import replace_table
from shelfline.sources.loose_records import conform_records
from shelfline.sources.old_exports import split_records
from shelfline.sources.tables import read_for_parsing, read_table


def old_export_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import legacy CSV exports of any layout into the catalogue schema, without deriving values.

    Valid records are written to the ``imported_records`` table, partitioned by day, and returned.
    Invalid ones are written to ``rejected_records`` with their file, number, reason and text.
    """
    output_dir = output_dir or default_output_dir(spark, "old_export_import")
    records = materialize(
        split_records(read_for_parsing(spark, data_dir, "old_exports"))
    )
    rejected_df = records.where("reason IS NOT NULL").drop(*CATALOG_COLUMNS)
    replace_table(rejected_df, f"{output_dir}/rejected_records")
    valid_df = records.where("reason IS NULL").select(
        "file_id", "record_no", *CATALOG_COLUMNS
    )
    return replace_table(valid_df, f"{output_dir}/imported_records", ["crawl_date"])


def records_to_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Conform schemaless JSON records to the 16-column schema and write them as one CSV export.

    Missing keys become empty and extra keys are dropped. The export is named ``records_export``;
    payloads that are not JSON objects are written to the ``rejected_payloads`` table.
    """
    output_dir = output_dir or default_output_dir(spark, "records_to_csv")
    conformed_df = conform_records(read_table(spark, data_dir, "loose_records"))
    records = materialize(
        conformed_df.selectExpr(
            "* EXCEPT (payload)", "if(is_object, NULL, payload) AS payload"
        )
    )
    rejected_df = records.where("NOT is_object").select("record_id", "payload")
    replace_table(rejected_df, f"{output_dir}/rejected_payloads")
    valid_df = records.where("is_object").select("record_id", *CATALOG_COLUMNS)
    write_export(valid_df, f"{output_dir}/records_export", ["record_id"])
    return valid_df
