"""Jobs that write share-safe copies: Parquet tables, JSON lines and the schema catalog.

Each job writes with ``mode("overwrite")`` so a rerun replaces the earlier
copy, then returns what it wrote, read back from the target folder. Only
redacted DataFrames are ever handed to a writer.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.plans import inspection_jobs, redaction_jobs
from scrubframe.sources.sinks import write_json_lines, write_parquet
from scrubframe.sources.storage import output_dir

TABLES_AT_ONCE = 4


def export_redacted_members(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write members with every column redacted as Parquet; return the written table."""
    path = output_dir(spark, "redact_members_export", target)
    return write_parquet(redaction_jobs.redact_members(spark, data_dir), path)


def export_members_json(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write redacted members as JSON lines (NULLs kept); return ``member_id, json``."""
    path = output_dir(spark, "json_export", target)
    lines = write_json_lines(redaction_jobs.redact_members(spark, data_dir), path)
    return lines.select(
        F.get_json_object("value", "$.member_id").cast("bigint").alias("member_id"),
        F.col("value").alias("json"),
    )


def export_all_tables(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write every table of the data set in share-safe form, several at a time; return rows written per table."""
    base = output_dir(spark, "redact_all_tables_export", target)

    def export(table: tuple[str, DataFrame]) -> DataFrame:
        written = write_parquet(table[1], f"{base}/{table[0]}")
        return written.agg(F.count(F.lit(1)).cast("bigint").alias("rows_written")).select(F.lit(table[0]).alias("table_name"), "rows_written")

    with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
        return reduce(DataFrame.unionByName, pool.map(export, redaction_jobs.redacted_dataset_tables(spark, data_dir).items()))


def export_schema_catalog(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write one JSON line per table describing it; return ``table_name, description``."""
    path = output_dir(spark, "export_schema_catalog", target)
    catalog_rows = inspection_jobs.schema_catalog_rows(spark, data_dir)
    catalog_rows.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema("table_name string, description string").json(path)
