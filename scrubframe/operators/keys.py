"""Checks of declared primary and foreign keys against the data.

Parquet tables enforce no constraints, so keys are declared by the caller and
verified with aggregations:

* a primary key groups rows by the key (partial aggregation per task, so a
  hot key is reduced before the shuffle) and counts NULL keys and keys held
  by more than one row;
* a foreign key first counts child rows per key value, which collapses a hot
  key to one row, then anti-joins those distinct values with the distinct
  parent keys. Adaptive execution picks a broadcast or sort-merge join from
  the measured sizes, so no side is broadcast on a guess.

``check_keys`` verifies any number of keys together. Each table is scanned once: a row yields one
entry for each key it takes part in, as a child or as a parent, and one aggregation
counts the entries of all keys, so no join is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(f"`{c}`").isNull()
    return cond


def key_counts(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows per distinct key value, with ``has_null`` when any key part is NULL."""
    grouped = df.groupBy(*[F.col(f"`{c}`").alias(f"k{i}") for i, c in enumerate(key)])
    keyed = grouped.agg(F.count(F.lit(1)).alias("n"))
    parts = [f"k{i}" for i in range(len(key))]
    return keyed.withColumn("has_null", _any_null(parts))


def summarize_primary(counts: DataFrame) -> DataFrame:
    """``rows, null_key_rows, duplicate_keys, is_valid`` from :func:`key_counts` output."""
    summary = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("has_null"), F.col("n"))), F.lit(0)).cast("bigint").alias(
            "null_key_rows"
        ),
        F.count(F.when(~F.col("has_null") & (F.col("n") > 1), 1)).cast("bigint").alias(
            "duplicate_keys"
        ),
    )
    return summary.withColumn(
        "is_valid", (F.col("null_key_rows") == 0) & (F.col("duplicate_keys") == 0)
    )


def primary_key_summary(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: ``rows, null_key_rows, duplicate_keys, is_valid`` for the key."""
    return summarize_primary(key_counts(df, key))


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Every non-NULL key value held by two or more rows, with its number of ``copies``."""
    counts = key_counts(df, key).where(~F.col("has_null") & (F.col("n") > 1))
    return counts.select(
        *[F.col(f"k{i}").alias(c) for i, c in enumerate(key)],
        F.col("n").cast("bigint").alias("copies"),
    )


def orphan_keys(
    child: DataFrame,
    child_key: Sequence[str],
    parent: DataFrame,
    parent_key: Sequence[str],
) -> DataFrame:
    """Child key values with no NULL part that the parent does not hold, with their row counts.

    Parts are paired by position; the result keeps the child's column names
    and adds ``rows``.
    """
    if len(child_key) != len(parent_key):
        raise ValueError("a foreign key pairs the same number of child and parent columns")
    counts = key_counts(child, child_key).where(~F.col("has_null"))
    parents = parent.select(
        *[F.col(f"`{c}`").alias(f"p{i}") for i, c in enumerate(parent_key)]
    ).distinct()
    cond = [counts[f"k{i}"] == parents[f"p{i}"] for i in range(len(child_key))]
    orphans = counts.join(parents, cond, "left_anti")
    return orphans.select(
        *[F.col(f"k{i}").alias(c) for i, c in enumerate(child_key)],
        F.col("n").cast("bigint").alias("rows"),
    )


def foreign_key_summary(
    child: DataFrame,
    child_key: Sequence[str],
    parent: DataFrame,
    parent_key: Sequence[str],
) -> DataFrame:
    """One row: ``child_rows, null_key_rows, orphan_rows, is_valid``.

    A child row with a NULL in any key part is never an orphan.
    """
    if len(child_key) != len(parent_key):
        raise ValueError("a foreign key pairs the same number of child and parent columns")
    return summarize_foreign(key_counts(child, child_key), parent, parent_key)


def summarize_foreign(counts: DataFrame, parent: DataFrame, parent_key: Sequence[str]) -> DataFrame:
    """``child_rows, null_key_rows, orphan_rows, is_valid`` from child :func:`key_counts` output."""
    parents = parent.select(
        *[F.col(f"`{c}`").alias(f"p{i}") for i, c in enumerate(parent_key)]
    ).distinct().withColumn("_found", F.lit(True))
    cond = [counts[f"k{i}"] == parents[f"p{i}"] for i in range(len(parent_key))]
    matched = counts.join(parents, cond, "left")
    orphan = ~F.col("has_null") & F.col("_found").isNull()
    totals = matched.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(F.col("has_null"), F.col("n"))), F.lit(0)).cast("bigint").alias(
            "null_key_rows"
        ),
        F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )
    return totals.withColumn("is_valid", F.col("orphan_rows") == 0)


@dataclass(frozen=True)
class KeyCheck:
    """A key to verify: a primary key of ``table``, or with ``parent`` a foreign key into that table."""

    number: int
    table: str
    columns: tuple[str, ...]
    parent: str | None = None
    parent_columns: tuple[str, ...] = ()


def _common_types(check: KeyCheck, tables: dict[str, DataFrame]) -> list[str]:
    """The type in which each part of a key is compared."""
    if check.parent is None:
        return [tables[check.table].schema[c].dataType.simpleString() for c in check.columns]
    child, parent = tables[check.table].schema, tables[check.parent].schema
    spark = tables[check.table].sparkSession
    pairs = [(child[a].dataType.simpleString(), parent[b].dataType.simpleString()) for a, b in zip(check.columns, check.parent_columns, strict=True)]
    return [a if a == b else spark.range(0).select(F.coalesce(F.lit(None).cast(a), F.lit(None).cast(b)).alias("c")).schema["c"].dataType.simpleString() for a, b in pairs]


def check_keys(tables: dict[str, DataFrame], checks: Sequence[KeyCheck]) -> DataFrame:
    """``number, rows, null_key_rows, duplicate_keys, orphan_rows`` for every key of ``checks``.

    ``duplicate_keys`` counts distinct keys without NULL that several rows hold. ``orphan_rows`` counts rows without
    NULL whose key the parent lacks; for a primary key it means nothing. A key
    of a table without rows has no row here. A hot key is reduced within each task before the shuffle.
    """
    entries: dict[str, list[Column]] = {}
    for check in checks:
        types = _common_types(check, tables)

        def entry(columns: Sequence[str], child: bool, number: int = check.number, types: list[str] = types) -> Column:
            parts = [F.col(f"`{c}`").cast(t).cast("string") for c, t in zip(columns, types, strict=True)]
            return F.struct(F.lit(number).alias("number"), F.array(*parts).alias("key"), F.lit(child).alias("child"))

        entries.setdefault(check.table, []).append(entry(check.columns, True))
        if check.parent is not None:
            entries.setdefault(check.parent, []).append(entry(check.parent_columns, False))
    found = None
    for name, own in entries.items():
        rows = tables[name].select(F.explode(F.array(*own)).alias("e")).select("e.*")
        found = rows if found is None else found.union(rows)
    if found is None:
        raise ValueError("no keys to check")
    keys = found.groupBy("number", "key").agg(F.count(F.when(F.col("child"), 1)).alias("n"), F.bool_or(~F.col("child")).alias("held"))
    null = F.exists("key", lambda part: part.isNull())
    return keys.groupBy("number").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(null, F.col("n")).otherwise(0)).alias("null_key_rows"),
        F.count(F.when(~null & (F.col("n") > 1), 1)).alias("duplicate_keys"),
        F.sum(F.when(~null & ~F.col("held"), F.col("n")).otherwise(0)).alias("orphan_rows"),
    )
