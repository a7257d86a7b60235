"""Read-only verdicts for tables of SQL statements (query logs, audit trails)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubframe.functions.statements import normalize_sql, statement_pieces, verdict_from_pieces


def normalize_statements(df: DataFrame, sql: str = "sql_text", out: str = "normalized") -> DataFrame:
    """Add the comment-free, whitespace-collapsed text of each statement."""
    return df.withColumn(out, normalize_sql(F.col(sql)))


def screen_statements(df: DataFrame, sql: str = "sql_text") -> DataFrame:
    """Add ``allowed, reason, lead_keyword, forbidden_keywords`` for each statement.

    The statement is normalized and split once, in its own projection; the
    verdict is then read off the pieces.
    """
    staged = df.withColumn("_pieces", statement_pieces(normalize_sql(F.col(sql))))
    staged = staged.withColumn("_verdict", verdict_from_pieces(F.col(sql), F.col("_pieces")))
    return staged.select(
        "*",
        F.col("_verdict.allowed").alias("allowed"),
        F.col("_verdict.reason").alias("reason"),
        F.col("_verdict.lead_keyword").alias("lead_keyword"),
        F.col("_verdict.forbidden_keywords").alias("forbidden_keywords"),
    ).drop("_verdict", "_pieces")


def blocked_statement_summary(verdicts: DataFrame, who: str = "user_name") -> DataFrame:
    """Statements per sender and verdict reason (including ``ok``)."""
    return verdicts.groupBy(who, "reason").agg(F.count(F.lit(1)).cast("bigint").alias("statements"))


def forbidden_keyword_counts(verdicts: DataFrame, who: str = "user_name") -> DataFrame:
    """Per forbidden word found: statements holding it and distinct senders among them.

    The distinct senders are counted exactly with a two-level aggregation:
    first (word, sender) pairs, then words, so a prolific sender adds one row
    per word, not one per statement.
    """
    # explode_outer, then a filter on its output: a plain explode would make the
    # optimizer push a size test below the screen and evaluate it twice.
    hits = verdicts.select(
        F.explode_outer("forbidden_keywords").alias("keyword"), F.col(who).alias("who")
    ).where(F.col("keyword").isNotNull())
    per_sender = hits.groupBy("keyword", "who").agg(F.count(F.lit(1)).alias("n"))
    return per_sender.groupBy("keyword").agg(
        F.sum("n").cast("bigint").alias("statements"),
        F.count("who").cast("bigint").alias("users"),
    )
