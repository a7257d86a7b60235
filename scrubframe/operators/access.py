"""Who read tables that hold sensitive data, from a log of SQL statements."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubframe.operators.screening import normalize_statements, screen_statements

#: Lead keywords of allowed statements that return no rows of a table.
WITHOUT_ROWS = ("EXPLAIN", "SHOW")


def names_table(statement: Column, table: str) -> Column:
    """Whether a table's name stands in a statement as a whole word, in any case."""
    return statement.rlike(rf"(?i)(?<![\p{{L}}\p{{N}}_])\Q{table}\E(?![\p{{L}}\p{{N}}_])")


def sensitive_access(log: DataFrame, tables: Iterable[str], inventory: DataFrame) -> DataFrame:
    """Per user and sensitive table: statements that read it, the first and last of them, and what could be seen.

    ``inventory`` has ``table_name, label`` for what each table holds; others are left out.
    A name inside a literal counts as reading the table. A prolific user is one row a task after partial aggregation.
    """
    read = screen_statements(normalize_statements(log)).filter(F.col("allowed") & ~F.col("lead_keyword").isin(*WITHOUT_ROWS))
    named = F.array_compact(F.array(*(F.when(names_table(F.col("normalized"), t), F.lit(t)) for t in tables)))
    reads = read.select("user_name", "ts", F.explode_outer(named).alias("table_name")).filter("table_name IS NOT NULL")
    users = reads.groupBy("user_name", "table_name").agg(F.count("*").alias("statements"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    held = inventory.groupBy("table_name").agg(F.sort_array(F.collect_set("label")).alias("labels"))
    return users.join(held, "table_name").select("user_name", "table_name", "statements", "first_ts", "last_ts", "labels")
