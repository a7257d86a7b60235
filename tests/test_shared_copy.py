"""The share-safe copy of all tables, and what is told about it, against a walk over the stored rows in Python."""

from __future__ import annotations

import json
import re
from collections import Counter
from datetime import datetime

import pytest
from flat_rules import redacted, redacted_json
from pyspark.sql import Row

from scrubframe.functions.names import is_secret_name
from scrubframe.functions.text import PLACEHOLDER_PATTERN
from scrubframe.plans import export_jobs, redaction_jobs
from scrubframe.sources.namespace import read_table

TABLES = ("members", "service_accounts", "member_profiles", "app_logs", "query_log", "webhook_payloads")


def _scrubbed(value, secret=False):
    if isinstance(value, Row):
        value = value.asDict()
    if isinstance(value, dict):
        return {k: redacted_json(v) if k == "body" else _scrubbed(v, is_secret_name(k)) for k, v in value.items()}
    if isinstance(value, list):
        return [_scrubbed(v) for v in value]
    if secret and value is not None and value != "":
        return "[REDACTED:secret]"
    return redacted(value) if isinstance(value, str) else value


def _parsed(row: Row) -> dict:
    """A row of the copy; JSON text in ``body`` is read, since its spacing is free."""
    row = row.asDict(recursive=True)
    try:
        return row | ({"body": json.loads(row["body"], parse_constant=float.fromhex)} if row.get("body") else {})
    except ValueError:
        return row


def _text(value) -> str:
    return json.dumps(value, default=lambda v: f"{v:%Y-%m-%dT%H:%M:%S.%f}" if isinstance(v, datetime) else str(v), sort_keys=True)


@pytest.fixture(scope="module")
def expected(spark, odd) -> dict[str, list[dict]]:
    return {t: [_scrubbed(r) for r in read_table(spark, odd, t).collect()] for t in TABLES}


def test_every_table_is_copied_redacted(spark, odd, scratch_dir, expected):
    written = {r.table_name: r.rows_written for r in export_jobs.export_all_tables(spark, odd, scratch_dir).collect()}
    assert written == {t: len(rows) for t, rows in expected.items()}
    for table, rows in expected.items():
        assert Counter(_text(_parsed(r)) for r in spark.read.parquet(f"{scratch_dir}/{table}").collect()) == Counter(map(_text, rows)), table


def test_sensitive_columns_are_counted_by_row(spark, odd, expected):
    want = Counter(
        (table, column, label) for table, rows in expected.items() for row in rows for column, value in row.items()
        for label in set(re.findall(PLACEHOLDER_PATTERN, _text(value)))
    )
    got = redaction_jobs.sensitive_columns(spark, odd).collect()
    assert {(r.table_name, r.column_name, r.label): r.rows for r in got} == want and len(got) == len(want)


def test_schema_catalog_shows_redacted_rows_only(spark, odd, scratch_dir, expected):
    found = {r.table_name: json.loads(r.description) for r in export_jobs.export_schema_catalog(spark, odd, scratch_dir).collect()}
    assert found.keys() == {f"public.{t}" for t in (*TABLES, "key_specs")}
    for table, rows in expected.items():
        stored = read_table(spark, odd, table)
        if table == "webhook_payloads":  # A preview shows its JSON as text.
            rows = [_scrubbed(r) | {"body": redacted(r.body)} for r in stored.collect()]
        told = found[f"public.{table}"]
        assert [(c["name"], c["type"]) for c in told["columns"]] == stored.dtypes
        assert len(told["sample_rows"]) == 3 and set(map(_text, told["sample_rows"])) <= set(map(_text, rows)), table
    assert found["public.query_log"]["primary_key"] == ["stmt_id"]
