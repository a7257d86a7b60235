"""Tables and views of a schema in the session catalog.

The schema is a namespace like a folder of Parquet files, so the inventory, column
descriptions, table descriptions and key checks work on it alike. What it holds, and the
comments, defaults and declared lengths, are read from the catalog each time.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from scrubframe.sources.catalog import COLUMN_TYPE, exact_row_counts
from scrubframe.sources.namespace import Namespace


def _quoted(*parts: str) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


@dataclass(frozen=True)
class CatalogNamespace(Namespace):
    """A catalog schema; ``locations`` has the folder of each table, and ``estimates`` the row counts that were analysed."""

    locations: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession, name: str, **kwargs) -> DataFrame:
        if name not in self.tables:
            raise KeyError(f"{self.schema}.{name} is not in the catalog")
        return spark.table(_quoted(self.schema, name))

    def path(self, name: str) -> str:
        return self.locations[name]

    def columns(self, spark: SparkSession, name: str) -> list[tuple]:
        """Columns as declared. Those of a view have no defaults of their own."""
        entries = super().columns(spark, name)
        return entries if name in self.locations else [(n, t, nullable, None, size) for n, t, nullable, _, size in entries]


def catalog_namespace(spark: SparkSession, schema: str) -> CatalogNamespace:
    """All tables and views that a catalog schema holds now; temporary views belong to no schema."""
    names = sorted(t.name for t in spark.catalog.listTables(_quoted(schema)) if not t.isTemporary)
    about = {n: json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(schema, n)} AS JSON").first()[0]) for n in names}
    return CatalogNamespace(
        folder="",
        tables=tuple(names),
        schema=schema,
        comments={n: d["comment"] for n, d in about.items() if d.get("comment")},
        locations={n: d["location"] for n, d in about.items() if d.get("location")},
        estimates={n: d["statistics"]["num_rows"] for n, d in about.items() if "num_rows" in d.get("statistics", {})},
    )


def describe_relations(spark: SparkSession, schema: str) -> DataFrame:
    """One row for each table and view: ``schema_name, table_name, row_count, comment, columns``.

    Rows are counted, not estimated, in one job for all relations; a relation
    that can't be read has no count. Partition columns come last, as in the table.
    """
    namespace = catalog_namespace(spark, schema)
    counts = exact_row_counts(spark, namespace)
    rows = [(schema, n, counts[n], namespace.comments.get(n), namespace.columns(spark, n)) for n in namespace.tables]
    columns = ", ".join(f"{f.name}: {f.dataType.simpleString()}" for f in COLUMN_TYPE)
    return spark.createDataFrame(rows, f"schema_name string, table_name string, row_count bigint, comment string, columns array<struct<{columns}>>")
