"""Reports, exports and streams compared with brute-force counts over the same rows."""

from __future__ import annotations

import json
import os
import re
from collections import Counter, defaultdict
from datetime import datetime
from pathlib import Path

from pyspark.sql import functions as F

from scrubframe.functions.rules import LABELS
from scrubframe.operators.estimates import approx_distinct_emails
from scrubframe.plans import export_jobs, redaction_jobs as rj
from scrubframe.sources.namespace import DECLARED_SCHEMAS
from scrubframe.streaming import log_streams
from flat_rules import redacted

PLACEHOLDER = re.compile(r"\[REDACTED:(" + "|".join(LABELS) + r")\]")
MEMBER_TEXT = ["full_name", "email", "phone", "ssn", "credit_card", "stripe_key", "session_jwt", "last_ip", "notes"]


def _logs(spark, folder):
    return spark.read.parquet(f"{folder}/app_logs.parquet").collect()


def test_redaction_report_counts(spark, sf001):
    members = spark.read.parquet(f"{sf001}/members.parquet").collect()
    rows, occ = Counter(), Counter()
    for m in members:
        for c in MEMBER_TEXT:
            found = PLACEHOLDER.findall(redacted(m[c]) or "")
            for label in set(found):
                rows[(c, label)] += 1
            for label in found:
                occ[(c, label)] += 1
    got = {(r.column, r.label): (r.rows, r.occurrences) for r in rj.members_redaction_report(spark, sf001).collect()}
    assert got == {k: (rows[k], occ[k]) for k in rows}


def test_change_summary_adds_up(spark, sf001):
    members = spark.read.parquet(f"{sf001}/members.parquet").collect()
    got = {r.column: r for r in rj.members_change_summary(spark, sf001).collect()}
    for c in MEMBER_TEXT:
        nulls = sum(m[c] is None for m in members)
        changed = sum(m[c] is not None and redacted(m[c]) != m[c] for m in members)
        assert (got[c].null_rows, got[c].changed_rows, got[c].unchanged_rows) == (
            nulls, changed, len(members) - nulls - changed)


def test_leak_trend_and_member_exposure(spark, odd):
    logs = _logs(spark, odd)
    records = {}
    for r in logs:
        records[r.log_id] = r
    trend_records, trend_occ = Counter(), Counter()
    exposure = defaultdict(lambda: [set(), set()])
    for r in records.values():
        found = PLACEHOLDER.findall(redacted(r.message) or "")
        for label in set(found):
            key = (r.ts.date(), r.service, label)
            trend_records[key] += 1
            trend_occ[key] += found.count(label)
        if found and r.member_id is not None:
            exposure[r.member_id][0].add(r.log_id)
            exposure[r.member_id][1].update(found)
    got = {(r.day, r.service, r.label): (r.records, r.occurrences) for r in rj.log_leak_trend(spark, odd).collect()}
    assert got == {k: (trend_records[k], trend_occ[k]) for k in trend_records}
    got = {r.member_id: (r.exposed_records, r.labels) for r in rj.member_exposure(spark, odd).collect()}
    assert got == {m: (len(v[0]), sorted(v[1])) for m, v in exposure.items()}


def test_prevalence_estimate_is_close(spark, sf001):
    logs = _logs(spark, sf001)
    exact = Counter()
    for r in logs:
        for label in set(PLACEHOLDER.findall(redacted(r.message) or "")):
            exact[label] += 1
    got = {r.label: r.share for r in rj.log_label_prevalence(spark, sf001).collect()}
    assert set(got) == set(LABELS)
    for label in LABELS:
        share = exact[label] / len(logs)
        assert abs(got[label] - share) <= 0.005 + 0.05 * share


def test_distinct_email_estimate_is_close(spark):
    # Invented addresses: 400 in one service, half of them twice and in another case; none in the other.
    rows = [("a", f"from user{i}@host{i % 7}.example.com, thanks") for i in range(400)]
    rows += [("a", f"USER{i}@host{i % 7}.example.com") for i in range(200)] + [("b", "no address @ all")]
    logs = spark.createDataFrame(rows, "service string, message string")
    found = {r.service: r.distinct_emails for r in approx_distinct_emails(logs, "service", "message").collect()}
    assert found.keys() == {"a"} and abs(found["a"] - 400) <= 20


def test_exports_write_only_redacted_rows(spark, sf001, scratch_dir):
    first = export_jobs.export_redacted_members(spark, sf001, f"{scratch_dir}/members").count()
    again = export_jobs.export_redacted_members(spark, sf001, f"{scratch_dir}/members").count()
    assert first == again == spark.read.parquet(f"{sf001}/members.parquet").count()
    lines = export_jobs.export_members_json(spark, sf001, f"{scratch_dir}/json").collect()
    members = {r.member_id: r for r in spark.read.parquet(f"{sf001}/members.parquet").collect()}
    for line in lines:
        obj = json.loads(line.json)
        raw = members[line.member_id]
        assert list(obj) == list(raw.asDict())
        assert obj["email"] == redacted(raw.email)
        assert datetime.fromisoformat(obj["created_at"]) == raw.created_at
    counts = {r.table_name: r.rows_written for r in export_jobs.export_all_tables(spark, sf001, f"{scratch_dir}/all").collect()}
    for name, n in counts.items():
        assert n == spark.read.parquet(f"{sf001}/{name}.parquet").count()


def test_stream_jobs_equal_batch(spark, tiny):
    verdicts = {r.stmt_id: tuple(r) for r in log_streams.run_statement_screening(spark, tiny).collect()}
    from scrubframe.plans.screening_jobs import screen_logged_statements

    batch = {r.stmt_id: tuple(r) for r in screen_logged_statements(spark, tiny).collect()}
    assert verdicts == batch
    again = log_streams.run_statement_screening(spark, tiny)
    assert again.count() == len(batch)


def test_streams_take_old_files_after_a_restart(spark, sf001, scratch_dir):
    """Each stream is stopped, given a file with an old timestamp, and started again."""
    names = {"app_logs": (log_streams.run_log_redaction, log_streams.run_label_totals, log_streams.run_secret_alerts), "query_log": (log_streams.run_statement_screening,)}
    for table, jobs in names.items():
        rows = spark.read.parquet(f"{sf001}/{table}.parquet").limit(900)
        first, second = rows.randomSplit([0.5, 0.5], 3)
        folder, whole = f"{scratch_dir}/{table}-in", f"{scratch_dir}/{table}-whole"
        first.coalesce(1).write.parquet(f"{folder}/{table}.parquet")
        for job in jobs:
            job(spark, folder, f"{scratch_dir}/{job.__name__}")
        before = set(Path(f"{folder}/{table}.parquet").glob("part-*"))
        second.coalesce(1).write.mode("append").parquet(f"{folder}/{table}.parquet")
        for new in set(Path(f"{folder}/{table}.parquet").glob("part-*")) - before:
            os.utime(new, (1_600_000_000, 1_600_000_000))
        spark.read.parquet(f"{folder}/{table}.parquet").coalesce(1).write.parquet(f"{whole}/{table}.parquet")
        for job in jobs:
            resumed = job(spark, folder, f"{scratch_dir}/{job.__name__}")
            at_once = job(spark, whole, f"{scratch_dir}/{job.__name__}-whole")
            assert sorted(map(str, resumed.collect())) == sorted(map(str, at_once.collect())), job.__name__


def test_until_stable_counts_changing_passes(spark, scratch_dir):
    # Made-up log rows for the test.
    messages = ["pwd=a@b.c", "plain", None, "", "mail kim@example.org"]
    folder = f"{scratch_dir}/logs"
    rows = [(i, None, None, None, None, None, None, None, m) for i, m in enumerate(messages, 1)]
    spark.createDataFrame(rows, DECLARED_SCHEMAS["app_logs"]).write.parquet(f"{folder}/app_logs.parquet")
    got = {r.log_id: (r.message, r.passes) for r in rj.redact_logs_until_stable(spark, folder).collect()}
    assert got[1] == ("pwd=[REDACTED:secret]", 2)
    assert got[2] == ("plain", 0)
    assert got[3] == (None, 0) and got[4] == ("", 0)
    assert got[5] == ("mail [REDACTED:email]", 1)


def test_until_stable_matches_python_fixed_point(spark, sf001):
    got = {}
    for r in rj.redact_logs_until_stable(spark, sf001).collect():
        got.setdefault(r.log_id, (r.message, r.passes))
    for r in _logs(spark, sf001):
        text, passes = r.message, 0
        for _ in range(10):
            nxt = redacted(text)
            if nxt == text:
                break
            text, passes = nxt, passes + 1
        assert got[r.log_id] == (text, passes if r.message else 0), r.message


def test_shared_inventory_counts_rows_per_label(spark, sf001):
    got = {(r.table_name, r.column_name, r.label): r.rows for r in rj.shared_sensitive_columns(spark, sf001).collect()}
    want = Counter()
    for r in spark.read.parquet(f"{sf001}/documents.parquet").collect():
        for column in ("text", "lang", "source"):
            for label in set(PLACEHOLDER.findall(redacted(r[column]) or "")):
                want[("documents", column, label)] += 1
    for r in spark.read.parquet(f"{sf001}/pages.parquet").collect():
        for column in ("url", "html"):
            for label in set(PLACEHOLDER.findall(redacted(r[column]) or "")):
                want[("pages", column, label)] += 1
    assert {k: v for k, v in got.items() if k[0] in ("documents", "pages")} == dict(want)
    assert {k[0] for k in got} <= {"documents", "pages", "conversations", "events"}
