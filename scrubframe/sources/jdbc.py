"""Parallel extract of a relational table over JDBC.

A table is read by ``numPartitions`` concurrent range queries on a numeric
partition column, so a large table streams into many tasks instead of one
connection. Bounds come from the caller or, when absent, from one ``min/max``
query on the source. The rows can then go straight through ``redact_table``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    *,
    partition_column: str | None = None,
    num_partitions: int | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` from ``url``, split into ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=props)
    parts = num_partitions or spark.sparkContext.defaultParallelism
    if lower_bound is None or upper_bound is None:
        bounds = spark.read.jdbc(
            url,
            f"(SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}) bounds",
            properties=props,
        ).first()
        lower_bound = int(bounds.lo) if bounds.lo is not None else 0
        upper_bound = int(bounds.hi) if bounds.hi is not None else 0
    return spark.read.jdbc(
        url,
        table,
        column=partition_column,
        lowerBound=lower_bound,
        upperBound=upper_bound + 1,
        numPartitions=parts,
        properties=props,
    )
