"""Statement normalization and read-only verdicts."""

from __future__ import annotations

import pytest

from scrubframe.operators.screening import normalize_statements, screen_statements

CASES = [
    ("SELECT 1", "ok"),
    ("with t as (select 1) select * from t", "ok"),
    ("EXPLAIN SELECT 1", "ok"),
    ("SHOW TABLES", "ok"),
    ("TABLE members", "ok"),
    ("VALUES (1)", "ok"),
    ("   select 1   ", "ok"),
    ("/* hi */ SELECT 1 -- bye", "ok"),
    ("SELECT 1;", "ok"),
    ("SELECT updated_at FROM t", "ok"),
    ("INSERT INTO t VALUES (1)", "bad_lead"),
    ("DROP TABLE t", "bad_lead"),
    ("GRANT ALL ON t TO x", "bad_lead"),
    ("VACUUM", "bad_lead"),
    ("EXPLAIN ANALYZE SELECT 1", "forbidden_keyword"),
    ("DO $$ BEGIN PERFORM 1; END $$", "multiple_statements"),
    ("SELECT 1; DELETE FROM t", "multiple_statements"),
    ("SELECT 1; -- c\nDELETE FROM t", "multiple_statements"),
    ("SELECT 'delete me'", "forbidden_keyword"),
    ("SELECT replace(a, 'x', 'y') FROM t", "forbidden_keyword"),
    ("", "empty"),
    ("   \t\n ", "empty"),
    (None, "empty"),
    ("-- only a comment", "empty"),
    (";", "empty"),
    (";;", "empty"),
    ("/* open comment", "bad_lead"),
]


DETAILS = [
    ("SELECT updated_at FROM t", "SELECT", []),
    ("with t as (select 1) select * from t", "WITH", []),
    ("INSERT INTO t VALUES (1)", "INSERT", ["INSERT"]),
    ("explain analyze delete from t", "EXPLAIN", ["ANALYZE", "DELETE"]),
    ("SELECT 'drop, then create; no'", None, None),
    ("SELECT 'drop, then create'", "SELECT", ["CREATE", "DROP"]),
    ("/* open comment", "/*", ["COMMENT"]),
    ("SELECT 1; DELETE FROM t", None, None),
    (None, None, None),
]


@pytest.mark.parametrize("sql,lead,hits", DETAILS)
def test_lead_word_and_hits(spark, sql, lead, hits):
    row = screen_statements(spark.createDataFrame([(sql,)], "sql_text string")).first()
    assert (row.lead_keyword, row.forbidden_keywords) == (lead, hits)


@pytest.mark.parametrize("sql,reason", CASES)
def test_verdicts(spark, sql, reason):
    df = spark.createDataFrame([(sql,)], "sql_text string")
    row = screen_statements(df).first()
    assert row.reason == reason
    assert row.allowed == (reason == "ok")


def test_normalization(spark):
    df = spark.createDataFrame([("SELECT  /* a\n b */ 1\t--x\n FROM t",), (None,), ("-- c",)], "sql_text string")
    assert [r.normalized for r in normalize_statements(df).collect()] == ["SELECT 1 FROM t", None, ""]


def test_quarantine_holds_refused_statements_scrubbed(spark, sf001, scratch_dir):
    from scrubframe.plans.screening_jobs import screen_and_quarantine
    from flat_rules import redacted

    verdicts = {r.stmt_id: r for r in screen_and_quarantine(spark, sf001, scratch_dir).collect()}
    log = {r.stmt_id: r for r in spark.read.parquet(f"{sf001}/query_log.parquet").collect()}
    assert verdicts.keys() == log.keys()
    for stmt_id, v in verdicts.items():
        assert (v.ts, v.user_name) == (log[stmt_id].ts, log[stmt_id].user_name)
    quarantine = {r.stmt_id: r for r in spark.read.parquet(f"{scratch_dir}/quarantine").collect()}
    assert quarantine.keys() == {k for k, v in verdicts.items() if v.reason != "ok"}
    for stmt_id, q in quarantine.items():
        assert q.reason == verdicts[stmt_id].reason
        assert q.sql_text == redacted(log[stmt_id].sql_text)
