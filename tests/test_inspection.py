"""Samples, previews, capped queries, catalog and key checks."""

from __future__ import annotations

import json
from collections import Counter

import duckdb
import pytest
from pyspark.errors import ParseException
from pyspark.sql import functions as F

from scrubframe.operators import keys
from scrubframe.operators.query import runnable_text, safe_select
from scrubframe.operators.sampling import clamp_size, preview_rows, sample_rows
from scrubframe.plans import export_jobs, inspection_jobs
from scrubframe.plans.screening_jobs import run_safe_select, run_safe_select_on_redacted_views
from scrubframe.sources import catalog
from scrubframe.sources.namespace import Namespace, dataset_namespace, full_namespace
from flat_rules import redacted


def test_sample_sizes_are_exact(spark):
    df = spark.range(0, 250).withColumnRenamed("id", "k")
    assert clamp_size(None) == 10
    assert sample_rows(df, 250).count() == 100
    assert sample_rows(df, 7).count() == 7
    assert sample_rows(df.limit(5), 50).count() == 5
    rows = [r.k for r in sample_rows(df, 100).collect()]
    assert len(set(rows)) == 100


def test_sample_is_roughly_uniform(spark):
    df = spark.range(0, 20).withColumnRenamed("id", "k")
    seen = Counter()
    for _ in range(40):
        seen.update(r.k for r in sample_rows(df, 5).collect())
    # Each key is expected 10 times; a fixed or biased draw would leave keys out.
    assert len(seen) == 20 and max(seen.values()) < 25


def test_repeatable_sample_follows_md5_order(spark):
    df = spark.range(0, 50).withColumnRenamed("id", "k")
    got = [r.k for r in sample_rows(df, 5, seed=7, key=["k"]).collect()]
    again = [r.k for r in sample_rows(df, 5, seed=7, key=["k"]).collect()]
    con = duckdb.connect()
    want = [
        r[0]
        for r in con.execute(
            "SELECT k FROM range(0, 50) t(k) ORDER BY md5('7' || chr(31) || CAST(k AS VARCHAR)), k LIMIT 5"
        ).fetchall()
    ]
    assert got == again == want


def test_sample_plan_is_top_n(spark):
    df = spark.range(0, 1000)
    plan = sample_rows(df, 10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_preview_is_unredacted_by_default(spark, sf001):
    rows = inspection_jobs.preview_members(spark, sf001).collect()
    members = {r.member_id: r for r in spark.read.parquet(f"{sf001}/members.parquet").collect()}
    assert len(rows) == 3
    for r in rows:
        assert r == members[r.member_id]
    scrubbed = preview_rows(spark.read.parquet(f"{sf001}/members.parquet"), 3, redact="on").collect()
    for r in scrubbed:
        assert r.email == redacted(members[r.member_id].email)


@pytest.mark.parametrize("n,truncated", [(99, False), (100, False), (101, True)])
def test_safe_select_cap_and_truncation(spark, n, truncated):
    spark.range(0, n).createOrReplaceTempView("numbers")
    result = safe_select(spark, "SELECT id FROM numbers ORDER BY id LIMIT 1000", cap=100)
    assert result.allowed
    assert result.row_count == min(n, 100)
    assert result.truncated is truncated
    assert [r.id for r in result.rows.collect()] == list(range(min(n, 100)))


def test_safe_select_refuses_writes_and_accepts_trailing_forms(spark):
    spark.range(0, 3).createOrReplaceTempView("numbers")
    for sql, reason in [
        ("DELETE FROM numbers", "bad_lead"),
        ("SELECT 1; DROP TABLE numbers", "multiple_statements"),
        ("SELECT * FROM numbers -- tail", "ok"),
        ("SELECT * FROM numbers ;  ", "ok"),
        ("SHOW TABLES", "unsupported_lead"),
    ]:
        result = safe_select(spark, sql)
        assert result.reason == reason, sql
        assert (result.rows is None) == (reason != "ok")
    assert runnable_text("SELECT 1; -- done") == "SELECT 1"


def test_safe_select_redacts_and_views_hide_secrets(spark, sf001):
    plain = run_safe_select(spark, sf001)
    assert plain.row_count == 100 and plain.truncated is True
    members = {r.member_id: r for r in spark.read.parquet(f"{sf001}/members.parquet").collect()}
    rows = plain.rows.collect()
    assert [r.member_id for r in rows] == sorted(members)[:100]
    for r in rows:
        raw = members[r.member_id]
        assert (r.full_name, r.email, r.notes) == tuple(redacted(x) for x in (raw.full_name, raw.email, raw.notes))
    joined = run_safe_select_on_redacted_views(spark, sf001)
    rows = joined.rows.collect()
    assert len(rows) == joined.row_count <= 100
    assert all(r.p in (None, "", "[REDACTED:secret]") for r in rows)


def test_name_resolution(spark):
    ns = Namespace("/nowhere", ("members", "app_logs"))
    specs = spark.createDataFrame(
        [(1, "members"), (2, "public.app_logs"), (3, "Members"), (4, "members;drop"), (5, "a.b.c"), (6, "x.members")],
        "spec_id int, table_name string",
    )
    got = {r.spec_id: tuple(r)[1:] for r in catalog.resolve_table_names(specs, ns).drop("table_name").collect()}
    assert got[1] == ("public", "members", True, True)
    assert got[2] == ("public", "app_logs", True, True)
    assert got[3] == ("public", "Members", True, False)
    assert got[4][2:] == (False, False)
    assert got[5] == ("a", "b.c", False, False)
    assert got[6] == ("x", "members", True, False)


def test_pretty_size(spark):
    sizes = [0, 10239, 10240, 20 * 1024 * 1024, 5 * 1024**3, 3 * 1024**4, 40 * 1024**5]
    df = spark.createDataFrame([(s,) for s in sizes], "b bigint")
    got = [r.s for r in df.select(catalog.pretty_size(F.col("b")).alias("s")).collect()]
    assert got == ["0 bytes", "10239 bytes", "10 kB", "20 MB", "5120 MB", "3072 GB", "40 PB"]


def test_list_tables_and_counts(spark, sf001):
    rows = inspection_jobs.inventory(spark, sf001).collect()
    con = duckdb.connect()
    assert [r.name for r in rows] == sorted(r.name for r in rows)
    for r in rows:
        n = con.execute(f"SELECT count(*) FROM read_parquet('{sf001}/{r.name}.parquet')").fetchone()[0]
        assert r.row_estimate == n and r.row_estimate_exact is True
        assert r.size_bytes > 0 and r.schema == "public" and r.comment is None


def test_unreadable_table_counts_as_null(spark, sf001):
    ns = Namespace(sf001, ("members", "no_such_table"))
    counts = catalog.exact_row_counts(spark, ns)
    assert counts["no_such_table"] is None and counts["members"] > 0


def test_describe_columns_types(spark, sf001):
    rows = inspection_jobs.describe_all_columns(spark, sf001).collect()
    types = {(r.table_name, r.column_name): r.data_type for r in rows}
    assert types[("service_accounts", "secret_amount")] == "decimal(9,2)"
    assert types[("members", "created_at")] == "timestamp_ntz"
    assert types[("member_profiles", "attrs")] == "map<string,string>"
    assert all(r.nullable and r.column_default is None and r.max_length is None for r in rows)


def test_describe_table_uses_declared_keys(spark, sf001):
    row = inspection_jobs.describe_app_logs(spark, sf001).first()
    assert row.table_name == "public.app_logs"
    assert row.primary_key == ["log_id"]
    assert [tuple(f) for f in row.foreign_keys] == [
        ("member_id", "public.members", "member_id"),
        ("member_id", "public.members", "member_id"),
        ("service", "public.members", "full_name"),
    ]
    assert len(row.sample_rows) == 3


def test_schema_catalog_is_json(spark, sf001, scratch_dir):
    rows = export_jobs.export_schema_catalog(spark, sf001, scratch_dir).collect()
    assert len(rows) == 7
    for r in rows:
        d = json.loads(r.description)
        assert set(d) == {"table", "columns", "primary_key", "foreign_keys", "sample_rows"}
        assert d["table"] == r.table_name


def test_key_checks_on_built_rows(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (None, "b"), (3, "c")], "k int, v string")
    s = keys.primary_key_summary(df, ["k"]).first()
    assert (s.rows, s.null_key_rows, s.duplicate_keys, s.is_valid) == (5, 1, 1, False)
    parent = spark.createDataFrame([(1,), (1,), (3,)], "k int")
    f = keys.foreign_key_summary(df, ["k"], parent, ["k"]).first()
    assert (f.child_rows, f.null_key_rows, f.orphan_rows, f.is_valid) == (5, 1, 1, False)
    orphans = keys.orphan_keys(df, ["k"], parent, ["k"]).collect()
    assert [(r.k, r.rows) for r in orphans] == [(2, 1)]


def test_verify_declared_keys(spark, sf001):
    rows = {r.spec_id: r for r in inspection_jobs.verify_key_specs(spark, sf001).collect()}
    status = {k: r.status for k, r in rows.items()}
    assert status[16] == "invalid_name" and status[19] == "invalid_name"
    assert status[17] == "unknown_table" and status[21] == "unknown_table"
    assert status[22] == "unknown_column"
    assert rows[4].is_valid is False and rows[4].duplicate_keys > 0
    assert rows[1].is_valid is True and rows[1].orphan_rows is None
    assert rows[13].is_valid is False and rows[13].orphan_rows > 0
    assert rows[16].rows is None and rows[16].is_valid is None
    con = duckdb.connect()
    orphans = con.execute(
        f"SELECT count(*) FROM read_parquet('{sf001}/documents.parquet') d "
        f"WHERE NOT EXISTS (SELECT 1 FROM read_parquet('{sf001}/labels.parquet') l WHERE l.doc_id = d.doc_id)"
    ).fetchone()[0]
    assert rows[13].orphan_rows == orphans
    assert full_namespace(sf001).tables[:7] == dataset_namespace(sf001).tables


def test_describe_columns_lists_every_file_column_in_order(spark, sf001):
    rows = inspection_jobs.describe_all_columns(spark, sf001).collect()
    con = duckdb.connect()
    for table in {r.table_name for r in rows}:
        mine = [r.column_name for r in sorted((r for r in rows if r.table_name == table), key=lambda r: r.ordinal)]
        theirs = [d[0] for d in con.execute(f"DESCRIBE SELECT * FROM read_parquet('{sf001}/{table}.parquet')").fetchall()]
        assert mine == theirs, table


def test_capped_queries_keep_literals_and_take_stray_semicolons(spark):
    # The address is invented.
    def first(sql):
        result = safe_select(spark, sql, 5)
        return result.reason, result.rows and [tuple(r) for r in result.rows.collect()], result.truncated

    assert first("SELECT '/* keep */x', '-- this' -- not this") == ("ok", [("/* keep */x", "-- this")], False)
    assert first("; SELECT 1; ;")[:2] == first("SELECT 1; -- done")[:2] == ("ok", [(1,)])
    assert first("SELECT id FROM range(6)") == ("ok", [(i,) for i in range(5)], True)
    assert first("SELECT 'kim@mail.example' AS a, 1 AS a") == ("ok", [("[REDACTED:email]", 1)], False)
    with pytest.raises(ParseException):
        safe_select(spark, "SELECT '--'; SELECT 2", 5)
