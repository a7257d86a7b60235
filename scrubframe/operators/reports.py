"""Reports on what redaction finds and changes, built from placeholders only.

No report carries a raw value: counts come from the ``[REDACTED:<label>]``
placeholders in redacted output. Every report first reduces each row to a
small array of labels, so the shuffles carry labels and counts, never text,
and the final groups (column x label, or service x day x label) are few.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType, VariantType

from scrubframe.functions.rules import LABELS
from scrubframe.functions.text import placeholder_labels
from scrubframe.operators.redact import scrub_text_columns


def _as_text(c: Column, dtype) -> Column:
    """Text in which placeholders anywhere inside a value can be found."""
    if isinstance(dtype, StringType):
        return c
    if isinstance(dtype, (StructType, ArrayType, MapType, VariantType)):
        return F.to_json(c)
    return c.cast("string")


def _can_hold_text(dtype) -> bool:
    return isinstance(dtype, (StringType, StructType, ArrayType, MapType, VariantType))


def column_label_hits(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """One row per (row, column, label) found: ``column, label, occurrences``.

    Only columns that can hold text are looked at; a row without placeholders
    in a column yields nothing for it.
    """
    fields = [f for f in df.schema.fields if _can_hold_text(f.dataType)]
    if columns is not None:
        wanted = set(columns)
        fields = [f for f in fields if f.name in wanted]
    if not fields:
        raise ValueError("no column that can hold text")
    per_column = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column"),
                placeholder_labels(_as_text(F.col(f"`{f.name}`"), f.dataType)).alias("labels"),
            )
            for f in fields
        ]
    )
    # Rows without placeholders drop out in the explode below; a filter on the
    # labels would be pushed under the projection and run the rule chain twice.
    cells = df.select(F.explode(per_column).alias("cell")).select("cell.column", "cell.labels")
    return cells.select(
        "column",
        F.explode(F.array_distinct("labels")).alias("label"),
        "labels",
    ).select(
        "column",
        "label",
        F.size(F.filter("labels", lambda x: x == F.col("label"))).cast("bigint").alias("occurrences"),
    )


def redaction_report(redacted: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Per column and label: rows holding the label and its total occurrences."""
    hits = column_label_hits(redacted, columns)
    return hits.groupBy("column", "label").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("occurrences").cast("bigint").alias("occurrences"),
    )


def redaction_change_summary(
    df: DataFrame, columns: Iterable[str], labels: tuple[str, ...] | None = None
) -> DataFrame:
    """Per column: NULL rows, rows changed and rows unchanged by the text rules.

    Each value is compared with its redacted form in the same row, and a single
    global aggregation (partial per task, then final) does the counting.
    """
    columns = list(columns)
    pairs = []
    for i, c in enumerate(columns):
        pairs.append(F.col(f"`{c}`").alias(f"o_{i}"))
        pairs.append(F.col(f"`{c}`").alias(f"r_{i}"))
    scrubbed = scrub_text_columns(df.select(*pairs), [f"r_{i}" for i in range(len(columns))], labels)
    return _change_counts(scrubbed, columns)


def _change_counts(both: DataFrame, columns: list[str]) -> DataFrame:
    aggs = []
    for i in range(len(columns)):
        o, r = F.col(f"o_{i}"), F.col(f"r_{i}")
        aggs += [
            F.count(F.when(o.isNull(), 1)).alias(f"n_{i}"),
            F.count(F.when(o.isNotNull() & (o != r), 1)).alias(f"c_{i}"),
            F.count(F.when(o.isNotNull() & (o == r), 1)).alias(f"u_{i}"),
        ]
    totals = both.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col(f"n_{i}").cast("bigint").alias("null_rows"),
                F.col(f"c_{i}").cast("bigint").alias("changed_rows"),
                F.col(f"u_{i}").cast("bigint").alias("unchanged_rows"),
            )
            for i, c in enumerate(columns)
        ]
    )
    return totals.select(F.inline(rows))


def sensitive_column_inventory(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, top-level column and label: rows whose redacted value holds the label.

    ``tables`` maps a table name to its redacted DataFrame.
    """
    parts = []
    for name, redacted in tables.items():
        hits = column_label_hits(redacted)
        parts.append(
            hits.groupBy("column", "label")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(
                F.lit(name).alias("table_name"),
                F.col("column").alias("column_name"),
                "label",
                F.col("rows").cast("bigint").alias("rows"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def label_mask(labels: Column) -> Column:
    """A bit set of the known labels in an array, bit i for ``sorted(LABELS)[i]``."""
    ordered = sorted(LABELS)
    known = F.array(*[F.lit(x) for x in ordered])
    return F.aggregate(
        F.filter(labels, lambda x: F.array_contains(known, x)),
        F.lit(0).cast("bigint"),
        lambda acc, x: acc.bitwiseOR(F.pow(F.lit(2), F.array_position(known, x) - 1).cast("bigint")),
    )


def labels_found(df: DataFrame) -> Column:
    """An aggregate over redacted rows: the bit set of all labels in any of their columns.

    It can be observed while the rows are written.
    """
    texts = [_as_text(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields if _can_hold_text(f.dataType)]
    if not texts:
        return F.coalesce(F.bit_or(F.lit(0).cast("bigint")), F.lit(0).cast("bigint"))
    found = F.array_distinct(F.flatten(F.array(*[F.coalesce(placeholder_labels(t), F.array().cast("array<string>")) for t in texts])))
    return F.coalesce(F.bit_or(label_mask(found)), F.lit(0).cast("bigint"))


def labels_of_mask(mask: Column) -> Column:
    """The sorted labels whose bits are set in ``mask``."""
    ordered = sorted(LABELS)
    known = F.array(*[F.lit(x) for x in ordered])
    return F.filter(
        known,
        lambda x, i: F.getbit(mask, i) == 1,
    )


def record_labels(logs: DataFrame, message: str = "message") -> DataFrame:
    """Add ``labels``, the placeholder labels of an already redacted message, one per occurrence."""
    return logs.withColumn("labels", placeholder_labels(F.col(message)))


def leak_trend_daily(redacted_logs: DataFrame) -> DataFrame:
    """Per day of ``ts``, service and label: distinct records and placeholder occurrences.

    Copies of a record (same ``log_id``) are identical, so each (record, label)
    is counted once: a first aggregation keyed by the record removes copies,
    and a second one, small because it only holds (day, service, label), sums.
    """
    hits = (
        record_labels(redacted_logs)
        .select(
            "log_id",
            F.to_date("ts").alias("day"),
            "service",
            F.explode(F.array_distinct("labels")).alias("label"),
            "labels",
        )
        .select(
            "log_id",
            "day",
            "service",
            "label",
            F.size(F.filter("labels", lambda x: x == F.col("label"))).alias("occ"),
        )
    )
    per_record = hits.groupBy("log_id", "day", "service", "label").agg(F.max("occ").alias("occ"))
    return per_record.groupBy("day", "service", "label").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("occ").cast("bigint").alias("occurrences"),
    )


def member_exposure_counts(redacted_logs: DataFrame) -> DataFrame:
    """Per member: distinct exposing records and the sorted labels found in them.

    Labels travel as a fixed-size bit set and are merged with ``bit_or``, so a
    member owning a large share of all records never gathers a list in one task.
    """
    hits = (
        record_labels(redacted_logs.where(F.col("member_id").isNotNull()))
        .select("member_id", "log_id", F.explode(F.array_distinct("labels")).alias("label"))
        .select("member_id", "log_id", label_mask(F.array("label")).alias("mask"))
    )
    per_record = hits.groupBy("member_id", "log_id").agg(F.bit_or("mask").alias("mask"))
    per_member = per_record.groupBy("member_id").agg(
        F.count(F.lit(1)).alias("exposed_records"),
        F.bit_or("mask").alias("mask"),
    )
    return per_member.select(
        "member_id",
        F.col("exposed_records").cast("bigint").alias("exposed_records"),
        labels_of_mask(F.col("mask")).alias("labels"),
    )


def label_counts(redacted: DataFrame, text: str) -> DataFrame:
    """Per label: rows whose ``text`` holds it at least once, and total occurrences."""
    hits = (
        redacted.select(placeholder_labels(F.col(text)).alias("labels"))
        .select(F.explode(F.array_distinct("labels")).alias("label"), "labels")
        .select("label", F.size(F.filter("labels", lambda x: x == F.col("label"))).alias("occ"))
    )
    return hits.groupBy("label").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.sum("occ").cast("bigint").alias("occurrences"),
    )
