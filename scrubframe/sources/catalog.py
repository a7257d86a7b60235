"""Table inspection: inventory, row counts, columns, descriptions and name resolution.

Schemas come from the declared table schemas or the file footers, without
reading data. Row counts for all tables run as one Spark job (one count per
table, combined with ``unionByName``); a table that cannot be read gets a NULL
count, found by retrying table by table only when the combined job fails.
Stored sizes are summed from the file listing (``binaryFile`` with only the
``length`` column, so no file content is read).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from scrubframe.functions.names import is_switch_on
from scrubframe.functions.text import redact_text
from scrubframe.operators.redact import redact_table
from scrubframe.sources.namespace import DEFAULT_SCHEMA, Namespace, column_entries, parse_name
from scrubframe.sources.sinks import EXACT_TIMES

COLUMN_TYPE = StructType(
    [
        StructField("name", StringType()),
        StructField("type", StringType()),
        StructField("nullable", BooleanType()),
        StructField("default", StringType()),
        StructField("max_length", IntegerType()),
    ]
)
FOREIGN_KEY_TYPE = StructType(
    [
        StructField("from_column", StringType()),
        StructField("to_table", StringType()),
        StructField("to_column", StringType()),
    ]
)

# A name part may hold only Unicode letters, numbers and underscores.
NAME_PART = r"^[\p{L}\p{N}_]*\z"


# ---------------------------------------------------------------- names


def split_qualified(name: Column, default_schema: str = DEFAULT_SCHEMA) -> tuple[Column, Column]:
    """Split ``schema.table`` at the first dot; a bare name gets ``default_schema``."""
    dot = F.instr(name, ".")
    schema = F.when(dot > 0, F.substring_index(name, ".", 1)).otherwise(F.lit(default_schema))
    relation = F.when(dot > 0, F.substring(name, dot + 1, F.length(name))).otherwise(name)
    return schema, relation


def name_is_valid(schema: Column, relation: Column) -> Column:
    return schema.rlike(NAME_PART) & relation.rlike(NAME_PART)


def resolve_table_names(specs: DataFrame, namespace: Namespace, column: str = "table_name") -> DataFrame:
    """Add ``schema_name, relation_name, is_valid, exists`` for the names in ``column``.

    ``exists`` is exact: the schema must be the namespace's and the relation
    one of its tables, with case counting.
    """
    schema, relation = split_qualified(F.col(column), namespace.schema)
    tables = F.array(*[F.lit(t) for t in namespace.tables])
    resolved = specs.withColumn("schema_name", schema).withColumn("relation_name", relation)
    valid = name_is_valid(F.col("schema_name"), F.col("relation_name"))
    return resolved.withColumn("is_valid", valid).withColumn(
        "exists",
        F.col("is_valid")
        & (F.col("schema_name") == F.lit(namespace.schema))
        & F.array_contains(tables, F.col("relation_name")),
    )


def resolve_name(name: str, namespace: Namespace) -> tuple[str, str, bool, bool]:
    """Driver-side twin of :func:`resolve_table_names` for one caller-given name."""
    schema, relation, valid = parse_name(name, namespace.schema)
    exists = valid and schema == namespace.schema and relation in namespace.tables
    return schema, relation, valid, exists


# ---------------------------------------------------------------- sizes and counts


def pretty_size(size: Column) -> Column:
    """Bytes in human-readable form: bytes up to 10 kB, then kB, MB, GB, TB, PB.

    Each step divides by 1024 and rounds half away from zero, and a unit is
    used while the number stays below 10240 of it.
    """
    limit = 10 * 1024
    half_limit = 2 * limit - 1
    s = size.cast("bigint")
    halves = F.shiftright(s, 9)

    def rounded(x: Column) -> Column:
        return F.floor((x + 1) / 2).cast("bigint")

    out = F.when(F.abs(s) < limit, F.concat(s.cast("string"), F.lit(" bytes")))
    units = ["kB", "MB", "GB", "TB"]
    cur = halves
    for unit in units:
        out = out.when(F.abs(cur) < half_limit, F.concat(rounded(cur).cast("string"), F.lit(" " + unit)))
        cur = F.shiftright(cur, 10)
    return out.otherwise(F.concat(rounded(cur).cast("string"), F.lit(" PB")))


def _count_job(spark: SparkSession, namespace: Namespace, tables: list[str]) -> DataFrame:
    parts = [
        namespace.read(spark, t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def exact_row_counts(spark: SparkSession, namespace: Namespace) -> dict[str, int | None]:
    """Exact rows of every table; ``None`` for a table that cannot be read."""
    readable: list[str] = []
    counts: dict[str, int | None] = {}
    for t in namespace.tables:
        try:
            namespace.read(spark, t).schema
            readable.append(t)
        except Exception:
            counts[t] = None
    if readable:
        try:
            for row in _count_job(spark, namespace, readable).collect():
                counts[row.table_name] = row.row_count
        except Exception:
            for t in readable:
                try:
                    counts[t] = _count_job(spark, namespace, [t]).first().row_count
                except Exception:
                    counts[t] = None
    return counts


def table_row_counts(spark: SparkSession, namespace: Namespace) -> DataFrame:
    """``table_name, row_count`` for every table of the namespace."""
    counts = exact_row_counts(spark, namespace)
    rows = [(t, counts.get(t)) for t in namespace.tables]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def stored_sizes(spark: SparkSession, namespace: Namespace) -> dict[str, int | None]:
    """Total bytes of each table's stored files, from one listing job."""
    parts = []
    sizes: dict[str, int | None] = {}
    for t in namespace.tables:
        try:
            listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
                namespace.path(t)
            )
            parts.append(listing.select(F.lit(t).alias("t"), F.col("length")))
        except Exception:
            sizes[t] = None
    if parts:
        files = parts[0]
        for p in parts[1:]:
            files = files.unionByName(p)
        for row in files.groupBy("t").agg(F.sum("length").alias("b")).collect():
            sizes[row.t] = int(row.b)
    return sizes


def list_tables(
    spark: SparkSession, namespace: Namespace, schema: str | None = None, redact: object = False
) -> DataFrame:
    """``schema, name, row_estimate, row_estimate_exact, size_bytes, size, comment``.

    Tables of the session catalog that were analysed have that row count; all others are
    counted, which sets ``row_estimate_exact``. Sorted by schema, then name. With
    ``redact`` on, table comments get the text rules too.
    """
    if schema is not None and schema != namespace.schema:
        tables: list[str] = []
    else:
        tables = list(namespace.tables)
    estimates = namespace.estimates
    uncounted = replace(namespace, tables=tuple(t for t in tables if t not in estimates))
    counts = exact_row_counts(spark, uncounted) if uncounted.tables else {}
    sizes = stored_sizes(spark, namespace) if tables else {}
    rows = [
        (
            namespace.schema,
            t,
            estimates.get(t, counts.get(t)),
            counts.get(t) is not None,
            sizes.get(t),
            namespace.comments.get(t),
        )
        for t in tables
    ]
    df = spark.createDataFrame(
        rows,
        "schema string, name string, row_estimate bigint, row_estimate_exact boolean, "
        "size_bytes bigint, comment string",
    )
    return df.select(
        "schema",
        "name",
        "row_estimate",
        "row_estimate_exact",
        "size_bytes",
        pretty_size(F.col("size_bytes")).alias("size"),
        (redact_text("comment") if is_switch_on(redact) else F.col("comment")).alias("comment"),
    ).orderBy("schema", "name")


def stored_tables(spark: SparkSession, folder: str) -> list[str]:
    """The names of all tables stored as ``<folder>/<name>.parquet``, sorted; no file is opened."""
    files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.parquet").select("path")
    base = folder.rstrip("/").rsplit("/", 1)[-1]
    inside = F.substring_index("path", f"/{base}/", -1)
    names = files.select(F.regexp_extract(inside, r"^(.*?)\.parquet(?:/.*)?$", 1).alias("name")).distinct()
    return sorted(r.name for r in names.collect())


# ---------------------------------------------------------------- columns


def describe_columns(spark: SparkSession, namespace: Namespace) -> DataFrame:
    """One row per (table, column) in column order, read from the schemas only."""
    rows = []
    for t in namespace.tables:
        for i, (name, dtype, nullable, default, max_length) in enumerate(
            namespace.columns(spark, t), start=1
        ):
            rows.append((t, i, name, dtype, nullable, default, max_length))
    return spark.createDataFrame(
        rows,
        "table_name string, ordinal int, column_name string, data_type string, "
        "nullable boolean, column_default string, max_length int",
    )


# ---------------------------------------------------------------- keys and descriptions


@dataclass(frozen=True)
class DeclaredKeys:
    """The declared keys of one table, in key order."""

    primary_key: list[str]
    foreign_keys: list[tuple[str, str, str]]


def declared_keys(specs, namespace: Namespace, table: str) -> DeclaredKeys:
    """Keys declared for ``table`` in a key list (``kind, table_name, key_columns, ...``).

    ``specs`` is the key list as a DataFrame, or its rows already collected.

    The primary key is that of the lowest-numbered primary spec. Foreign keys
    pair key and referenced columns by position, in spec order; a bare
    referenced table gets the namespace's schema.
    """
    names = [table, namespace.qualified(table)]
    if isinstance(specs, DataFrame):
        mine = specs.where(F.col("table_name").isin(names)).orderBy("spec_id")
        # The key list is configuration: a handful of rows per table.
        chosen = mine.select("kind", "key_columns", "ref_table", "ref_columns").collect()
    else:
        chosen = sorted((r for r in specs if r.table_name in names), key=lambda r: r.spec_id)
    primary: list[str] = []
    foreign: list[tuple[str, str, str]] = []
    for spec in chosen:
        if spec.kind == "primary" and not primary:
            primary = list(spec.key_columns or [])
        elif spec.kind == "foreign":
            ref = spec.ref_table or ""
            to_table = ref if "." in ref else namespace.qualified(ref)
            for a, b in zip(spec.key_columns or [], spec.ref_columns or [], strict=False):
                foreign.append((a, to_table, b))
    return DeclaredKeys(primary, foreign)


def _columns_literal(entries, redact: bool = False) -> Column:
    def default(d) -> Column:
        value = F.lit(d).cast("string")
        return redact_text(value) if redact else value

    return F.array(
        *[
            F.struct(
                F.lit(n).alias("name"),
                F.lit(t).alias("type"),
                F.lit(nl).alias("nullable"),
                default(d).alias("default"),
                F.lit(m).cast("int").alias("max_length"),
            )
            for n, t, nl, d, m in entries
        ]
    ).cast(ArrayType(COLUMN_TYPE))


def _distinct_rows(df: DataFrame, n: int) -> list:
    """Any ``n`` distinct rows, or all if there are fewer.

    A few rows are fetched first, which reads as few files as needed. Only if they
    repeat each other too often is the whole table de-duplicated.
    """
    first = df.take(16 * n)
    distinct = list({repr(row): row for row in first}.values())
    if len(distinct) >= n or len(first) < 16 * n:
        return distinct[:n]
    text = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), {"ignoreNullFields": "false", **EXACT_TIMES})
    return df.withColumn("_row_json", text).dropDuplicates(["_row_json"]).drop("_row_json").take(n)


def describe_table(
    spark: SparkSession,
    namespace: Namespace,
    table: str,
    specs,
    sample_size: int = 3,
    redact: object = True,
) -> DataFrame:
    """One row: ``table_name, columns, primary_key, foreign_keys, sample_rows``.

    ``specs`` is the key list, as a DataFrame or as collected rows.

    The preview is any ``sample_size`` rows, redacted when ``redact`` is on.
    """
    schema, relation, valid, exists = resolve_name(table, namespace)
    if not valid:
        raise ValueError(f"invalid table name: {table!r}")
    if not exists:
        raise ValueError(f"no such table: {schema}.{relation}")
    df = namespace.read(spark, relation)
    keys = declared_keys(specs, namespace, relation)
    preview = redact_table(spark.createDataFrame(_distinct_rows(df, int(sample_size)), df.schema), redact)
    sample = preview.agg(F.collect_list(F.struct(*[F.col(f"`{c}`") for c in preview.columns])).alias("sample_rows"))
    fks = F.array(
        *[
            F.struct(F.lit(a).alias("from_column"), F.lit(b).alias("to_table"), F.lit(c).alias("to_column"))
            for a, b, c in keys.foreign_keys
        ]
    ).cast(ArrayType(FOREIGN_KEY_TYPE))
    return sample.select(
        F.lit(f"{schema}.{relation}").alias("table_name"),
        _columns_literal(namespace.columns(spark, relation), is_switch_on(redact)).alias("columns"),
        F.array(*[F.lit(c) for c in keys.primary_key]).cast("array<string>").alias("primary_key"),
        fks.alias("foreign_keys"),
        "sample_rows",
    )


def schema_catalog(
    spark: SparkSession,
    namespace: Namespace,
    specs: DataFrame,
    sample_size: int = 3,
    redact: object = True,
) -> DataFrame:
    """One row per table: ``table_name`` and ``description``, its description as compact JSON."""
    # The key list is configuration; read it once for all tables.
    spec_rows = specs.collect()
    parts = []
    for t in namespace.tables:
        d = describe_table(spark, namespace, t, spec_rows, sample_size, redact)
        parts.append(
            d.select(
                "table_name",
                F.to_json(
                    F.struct(
                        F.col("table_name").alias("table"),
                        "columns",
                        "primary_key",
                        "foreign_keys",
                        "sample_rows",
                    ),
                    {"ignoreNullFields": "false", **EXACT_TIMES},
                ).alias("description"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


__all__ = [
    "COLUMN_TYPE",
    "FOREIGN_KEY_TYPE",
    "DeclaredKeys",
    "column_entries",
    "declared_keys",
    "describe_columns",
    "describe_table",
    "exact_row_counts",
    "list_tables",
    "pretty_size",
    "resolve_name",
    "resolve_table_names",
    "schema_catalog",
    "split_qualified",
    "stored_sizes",
    "table_row_counts",
]

