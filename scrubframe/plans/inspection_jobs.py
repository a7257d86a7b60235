"""Inspection jobs: inventory, columns, declared keys, previews and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.operators import keys
from scrubframe.operators.sampling import preview_rows, sample_stored_rows
from scrubframe.sources import catalog
from scrubframe.sources.namespace import (
    Namespace,
    dataset_namespace,
    full_namespace,
    read_table,
)

# The primary key of each of the operator's tables.
DECLARED_PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "members": ("member_id",),
    "service_accounts": ("account_id",),
    "member_profiles": ("profile_id",),
    "app_logs": ("log_id",),
    "query_log": ("stmt_id",),
    "webhook_payloads": ("payload_id",),
    "key_specs": ("spec_id",),
}

# Foreign keys into members: (child table, child column).
MEMBER_FOREIGN_KEYS: tuple[tuple[str, str], ...] = (
    ("service_accounts", "member_id"),
    ("member_profiles", "member_id"),
    ("app_logs", "member_id"),
)


def resolve_key_spec_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split and validate each declared key's table name and say whether it exists."""
    ns = dataset_namespace(data_dir)
    specs = read_table(spark, data_dir, "key_specs")
    resolved = catalog.resolve_table_names(specs, ns)
    return resolved.select("spec_id", "schema_name", "relation_name", "is_valid", "exists")


def count_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact row count of every table of the operator's namespace."""
    return catalog.table_row_counts(spark, dataset_namespace(data_dir))


def describe_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of every namespace table with type, nullability, default and length."""
    return catalog.describe_columns(spark, dataset_namespace(data_dir))


def inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schema, name, exact rows, stored size and comment of each namespace table."""
    return catalog.list_tables(spark, dataset_namespace(data_dir))


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each table's declared primary key checked for NULLs and duplicates."""
    parts = []
    for table, key in DECLARED_PRIMARY_KEYS.items():
        summary = keys.primary_key_summary(read_table(spark, data_dir, table), key)
        parts.append(
            summary.select(
                F.lit(table).alias("table_name"),
                F.array(*[F.lit(k) for k in key]).alias("key_columns"),
                "rows",
                "null_key_rows",
                "duplicate_keys",
                "is_valid",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_member_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The declared foreign keys into members, checked for orphans."""
    members = read_table(spark, data_dir, "members")
    parts = []
    for table, column in MEMBER_FOREIGN_KEYS:
        summary = keys.foreign_key_summary(read_table(spark, data_dir, table), [column], members, ["member_id"])
        parts.append(
            summary.select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("from_column"),
                F.lit("public.members").alias("to_table"),
                F.lit("member_id").alias("to_column"),
                "child_rows",
                "null_key_rows",
                "orphan_rows",
                "is_valid",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_log_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log ids delivered more than once, with their number of copies."""
    return keys.duplicate_keys(read_table(spark, data_dir, "app_logs"), ["log_id"])


def orphan_log_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member ids referenced by logs that no member row holds, with their row counts."""
    logs = read_table(spark, data_dir, "app_logs")
    members = read_table(spark, data_dir, "members")
    return keys.orphan_keys(logs, ["member_id"], members, ["member_id"])


def preview_members(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Any three members, unredacted."""
    return preview_rows(read_table(spark, data_dir, "members"), n)


def sample_members(spark: SparkSession, data_dir: str, limit: int | None = 250, cap: int = 100) -> DataFrame:
    """A uniform random sample of members of min(limit, cap, rows) rows."""
    return sample_stored_rows(read_table(spark, data_dir, "members"), limit, cap=cap)


def sample_members_redacted(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    """A uniform random sample of members (ten by default), fully redacted."""
    return sample_stored_rows(read_table(spark, data_dir, "members"), limit, redact=True)


def describe_app_logs(spark: SparkSession, data_dir: str, table: str = "app_logs") -> DataFrame:
    """Columns, declared keys and a redacted three-row preview of one table."""
    ns = dataset_namespace(data_dir)
    specs = read_table(spark, data_dir, "key_specs")
    return catalog.describe_table(spark, ns, table, specs, 3, True)


def verify_key_specs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every declared key of the key list checked against the data."""
    ns = full_namespace(data_dir)
    specs = read_table(spark, data_dir, "key_specs")
    return verify_declared_keys(spark, specs, ns)


KEY_RESULTS = {"rows": "bigint", "null_key_rows": "bigint", "duplicate_keys": "bigint", "orphan_rows": "bigint", "is_valid": "boolean"}


def spec_status(spec, ns: Namespace, schemas: dict[str, list[str]]) -> str:
    """The first that applies of ``invalid_name``, ``unknown_table``, ``unknown_column``, ``length_mismatch`` and ``ok``."""
    names = [spec.table_name] + ([spec.ref_table] if spec.kind == "foreign" else [])
    resolved = [catalog.resolve_name(n or "", ns) for n in names]
    if not all(r[2] for r in resolved):
        return "invalid_name"
    if not all(r[3] for r in resolved):
        return "unknown_table"
    table_cols = schemas[resolved[0][1]]
    if not spec.key_columns or not all(c in table_cols for c in spec.key_columns):
        return "unknown_column"
    if spec.kind == "foreign":
        ref_cols = schemas[resolved[1][1]]
        ref = spec.ref_columns or []
        if not all(c in ref_cols for c in ref):
            return "unknown_column"
        if len(ref) != len(spec.key_columns):
            return "length_mismatch"
    return "ok"


def verify_declared_keys(spark: SparkSession, specs: DataFrame, ns: Namespace) -> DataFrame:
    """One verdict per key spec: name checks first, then counts for valid specs.

    The spec list is configuration (a few rows), read on the driver. All valid
    specs are counted together, with one scan for each table they name.
    """
    rows = specs.orderBy("spec_id").collect()
    schemas = {t: ns.read(spark, t).columns for t in ns.tables}
    verdicts = [(spec.spec_id, spec.kind, spec_status(spec, ns, schemas)) for spec in rows]
    checks = []
    for spec, (_, _, status) in zip(rows, verdicts, strict=True):
        if status == "ok":
            parent = catalog.resolve_name(spec.ref_table, ns)[1] if spec.kind == "foreign" else None
            own = catalog.resolve_name(spec.table_name, ns)[1]
            checks.append(keys.KeyCheck(spec.spec_id, own, tuple(spec.key_columns), parent, tuple(spec.ref_columns or ()) if parent else ()))
    out = spark.createDataFrame(verdicts, "spec_id int, kind string, status string")
    if not checks:
        return out.selectExpr("*", *(f"CAST(NULL AS {t}) AS {c}" for c, t in KEY_RESULTS.items()))
    tables = {t: ns.read(spark, t) for check in checks for t in (check.table, check.parent) if t}
    counts = keys.check_keys(tables, checks).withColumnRenamed("number", "spec_id")
    primary, ok = F.col("kind") == "primary", F.col("status") == "ok"

    def count(name: str, when: Column = ok) -> Column:
        return F.when(ok & when, F.coalesce(name, F.lit(0))).cast("bigint")

    found = out.join(counts, "spec_id", "left").select(
        "spec_id", "kind", "status",
        count("rows").alias("rows"),
        count("null_key_rows").alias("null_key_rows"),
        count("duplicate_keys", primary).alias("duplicate_keys"),
        count("orphan_rows", ~primary).alias("orphan_rows"),
    )
    valid = F.when(primary, (F.col("null_key_rows") == 0) & (F.col("duplicate_keys") == 0)).otherwise(F.col("orphan_rows") == 0)
    return found.withColumn("is_valid", F.when(ok, valid))


def schema_catalog_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact JSON description of every namespace table, with keys and redacted preview."""
    ns = dataset_namespace(data_dir)
    specs = read_table(spark, data_dir, "key_specs")
    return catalog.schema_catalog(spark, ns, specs)


# ---------------------------------------------------------------- reference SQL (DuckDB)

DUPLICATE_LOG_IDS_SQL = """
SELECT log_id, CAST(count(*) AS BIGINT) AS copies
FROM app_logs
WHERE log_id IS NOT NULL
GROUP BY log_id
HAVING count(*) > 1
"""

ORPHAN_LOG_MEMBERS_SQL = """
SELECT l.member_id, CAST(count(*) AS BIGINT) AS rows
FROM app_logs l
WHERE l.member_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = l.member_id)
GROUP BY l.member_id
"""

TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {t}"
    for t in DECLARED_PRIMARY_KEYS
)

PRIMARY_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, ['{k[0]}'] AS key_columns,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE {k[0]} IS NULL) AS BIGINT) AS null_key_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM (SELECT {k[0]} FROM {t} WHERE {k[0]} IS NOT NULL
        GROUP BY {k[0]} HAVING count(*) > 1)) AS duplicate_keys,
       count(*) FILTER (WHERE {k[0]} IS NULL) = 0
         AND (SELECT count(*) FROM (SELECT {k[0]} FROM {t} WHERE {k[0]} IS NOT NULL
              GROUP BY {k[0]} HAVING count(*) > 1)) = 0 AS is_valid
FROM {t}"""
    for t, k in DECLARED_PRIMARY_KEYS.items()
)

MEMBER_FOREIGN_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS from_column, 'public.members' AS to_table,
       'member_id' AS to_column,
       CAST(count(*) AS BIGINT) AS child_rows,
       CAST(count(*) FILTER (WHERE c.{c} IS NULL) AS BIGINT) AS null_key_rows,
       CAST(count(*) FILTER (WHERE c.{c} IS NOT NULL AND m.member_id IS NULL) AS BIGINT) AS orphan_rows,
       count(*) FILTER (WHERE c.{c} IS NOT NULL AND m.member_id IS NULL) = 0 AS is_valid
FROM {t} c LEFT JOIN (SELECT DISTINCT member_id FROM members) m ON c.{c} = m.member_id"""
    for t, c in MEMBER_FOREIGN_KEYS
)

RESOLVE_KEY_SPEC_NAMES_SQL = """
WITH parts AS (
  SELECT spec_id,
         CASE WHEN strpos(table_name, '.') > 0 THEN split_part(table_name, '.', 1) ELSE 'public' END
           AS schema_name,
         CASE WHEN strpos(table_name, '.') > 0 THEN substr(table_name, strpos(table_name, '.') + 1)
              ELSE table_name END AS relation_name
  FROM key_specs
), checked AS (
  SELECT *, regexp_full_match(schema_name, '[\\pL\\pN_]*')
            AND regexp_full_match(relation_name, '[\\pL\\pN_]*') AS is_valid
  FROM parts
)
SELECT spec_id, schema_name, relation_name, is_valid,
       is_valid AND schema_name = 'public'
         AND relation_name IN ('members', 'service_accounts', 'member_profiles', 'app_logs',
                               'query_log', 'webhook_payloads', 'key_specs') AS "exists"
FROM checked
"""
