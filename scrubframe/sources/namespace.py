"""Tables of a namespace stored as Parquet under one folder.

A namespace is one schema (``public`` by default) whose tables live as
``<folder>/<name>.parquet`` (a file or a folder of part files). Known tables are
read with their declared schema, so a file that drifts from it fails loudly
instead of silently changing column types downstream.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

DEFAULT_SCHEMA = "public"

# Declared schemas of the tables this library is usually pointed at.
DECLARED_SCHEMAS: dict[str, str] = {
    "members": (
        "member_id BIGINT, full_name STRING, email STRING, phone STRING, ssn STRING, "
        "credit_card STRING, stripe_key STRING, session_jwt STRING, last_ip STRING, "
        "notes STRING, created_at TIMESTAMP_NTZ"
    ),
    "service_accounts": (
        "account_id BIGINT, member_id BIGINT, account_name STRING, db_password STRING, "
        "user_api_key STRING, oauth_token STRING, token_count INT, secret_amount DECIMAL(9,2), "
        "is_secret BOOLEAN, city STRING, rotated_at TIMESTAMP_NTZ"
    ),
    "member_profiles": (
        "profile_id BIGINT, member_id BIGINT, "
        "profile STRUCT<display_name: STRING, email: STRING, password: STRING, recovery_phone: STRING>, "
        "tokens ARRAY<STRING>, attrs MAP<STRING, STRING>, "
        "contacts ARRAY<STRUCT<kind: STRING, phone: STRING, email: STRING>>, "
        "updated_at TIMESTAMP_NTZ"
    ),
    "app_logs": (
        "log_id BIGINT, ts TIMESTAMP_NTZ, ingested_at TIMESTAMP_NTZ, service STRING, host STRING, "
        "level STRING, member_id BIGINT, request_id STRING, message STRING"
    ),
    "query_log": (
        "stmt_id BIGINT, ts TIMESTAMP_NTZ, user_name STRING, database_name STRING, "
        "sql_text STRING, duration_ms BIGINT, client_addr STRING"
    ),
    "webhook_payloads": (
        "payload_id BIGINT, received_at TIMESTAMP_NTZ, source STRING, content_type STRING, body STRING"
    ),
    "key_specs": (
        "spec_id INT, kind STRING, table_name STRING, key_columns ARRAY<STRING>, "
        "ref_table STRING, ref_columns ARRAY<STRING>"
    ),
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING"
    ),
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
        "p_retailprice DOUBLE"
    ),
    "orders": (
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "lineitem": (
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
        "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
    ),
    "events": (
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, "
        "props STRING"
    ),
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
}

# The operator's own tables: people, accounts, profiles, logs, statements, webhooks, keys.
DATASET_TABLES: tuple[str, ...] = (
    "members",
    "service_accounts",
    "member_profiles",
    "app_logs",
    "query_log",
    "webhook_payloads",
    "key_specs",
)

# Tables shared with other projects that sit in the same folders.
SHARED_TABLES: tuple[str, ...] = (
    "region",
    "nation",
    "customer",
    "supplier",
    "part",
    "orders",
    "lineitem",
    "events",
    "documents",
    "embeddings",
    "pages",
    "benchmark",
    "labels",
    "conversations",
)


def table_path(folder: str, name: str) -> str:
    """Where the table ``name`` is stored under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *, tasks: int | None = None, any_columns: bool = False) -> DataFrame:
    """Read one table as it is stored.

    A known table whose stored columns differ from the declared ones, in name or
    type, is an error, unless ``any_columns`` is set. ``tasks`` spreads a table over that many tasks, at the
    price of a shuffle; by default it is scanned where it lies.
    """
    df = spark.read.parquet(table_path(folder, name))
    if name in DECLARED_SCHEMAS and not any_columns:
        declared = StructType.fromDDL(DECLARED_SCHEMAS[name])
        stored, expected = ({f.name: f.dataType.simpleString() for f in s} for s in (df.schema, declared))
        if stored != expected:
            changed = sorted(k for k in {*stored, *expected} if stored.get(k) != expected.get(k))
            raise ValueError(f"{name}: stored columns differ from the declared ones: {', '.join(changed)}")
    return df.repartition(tasks) if tasks else df


DECLARED_TYPE = "__CHAR_VARCHAR_TYPE_STRING"


def _max_length(field: StructField) -> int | None:
    """The length of a ``char`` or ``varchar`` column."""
    declared = re.fullmatch(r"(?:var)?char\((\d+)\)", field.metadata.get(DECLARED_TYPE, ""))
    return int(declared[1]) if declared else None


def column_entries(df: DataFrame) -> list[tuple[str, str, bool, str | None, int | None]]:
    """``(name, type, nullable, default, max_length)`` for each column, in order; types as declared, such as ``varchar(20)``."""
    return [
        (
            f.name,
            f.metadata.get(DECLARED_TYPE) or f.dataType.simpleString(),
            f.nullable,
            f.metadata.get("CURRENT_DEFAULT"),
            _max_length(f),
        )
        for f in df.schema.fields
    ]


def parse_name(name: str, default_schema: str = DEFAULT_SCHEMA) -> tuple[str, str, bool]:
    """Schema and table of ``schema.table`` or a bare name, and whether both are made of letters, digits and ``_`` only."""
    before, dot, after = name.partition(".")
    schema, table = (before, after) if dot else (default_schema, before)
    return schema, table, (schema + table).replace("_", "a").isalnum() or not schema + table


@dataclass(frozen=True)
class Namespace:
    """A schema and the tables it holds, stored under ``folder``."""

    folder: str
    tables: tuple[str, ...] = DATASET_TABLES
    schema: str = DEFAULT_SCHEMA
    comments: dict[str, str] = field(default_factory=dict)
    estimates: dict[str, int] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str, **kwargs) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"{self.schema}.{name} is not a table of this namespace")
        return read_table(spark, self.folder, name, **kwargs)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def columns(self, spark: SparkSession, name: str) -> list[tuple]:
        """``(name, type, nullable, default, max_length)`` of each column of a table."""
        return column_entries(self.read(spark, name))

    def scan(self, spark: SparkSession, qualified: str, **kwargs) -> DataFrame:
        """Read ``schema.table`` or a bare table name, refusing malformed names.

        The name is split at the first dot; each part may hold only letters,
        digits and underscores, so a name can never smuggle in other syntax.
        """
        schema, name, valid = parse_name(qualified, self.schema)
        if not valid:
            raise ValueError(f"not a table name: {qualified!r}")
        if schema != self.schema:
            raise KeyError(f"{schema}.{name} is not in schema {self.schema}")
        return self.read(spark, name, **kwargs)

    def qualified(self, name: str) -> str:
        return f"{self.schema}.{name}"


def dataset_namespace(folder: str) -> Namespace:
    """The operator's own seven tables."""
    return Namespace(folder, DATASET_TABLES)


def full_namespace(folder: str) -> Namespace:
    """The operator's tables together with the shared tables in the same folder."""
    return Namespace(folder, DATASET_TABLES + SHARED_TABLES)
