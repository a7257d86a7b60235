"""Audit operators against brute force. All names, values and secrets are made up for the tests."""

from __future__ import annotations

import json
import re
from collections import defaultdict

from pyspark.sql import functions as F

from scrubframe.functions.text import PLACEHOLDER_PATTERN
from scrubframe.operators import residual
from scrubframe.operators.access import sensitive_access
from scrubframe.operators.joinability import joinable_columns
from scrubframe.operators.json_fields import json_field_catalog
from scrubframe.operators.residual import known_values, residual_leaks
from scrubframe.plans import audit_jobs
from scrubframe.plans.redaction_jobs import redact_webhook_payloads, sensitive_columns
from scrubframe.plans.screening_jobs import normalize_logged_statements, screen_logged_statements
from scrubframe.sources.namespace import full_namespace, read_table


def _strings(value):
    if isinstance(value, str):
        yield value
    elif isinstance(value, dict):
        for v in value.values():
            yield from _strings(v)
    elif isinstance(value, (list, tuple)):
        for v in value:
            yield from _strings(v)


def _fold(text: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def _brute_leaks(known: set[tuple[str, str]], tables: dict) -> set[tuple]:
    """Searches every value in every string."""
    values, rows = defaultdict(set), defaultdict(set)
    values_of = [(source, v, re.compile(rf"(?<![^\W_]){re.escape(v)}(?![^\W_])")) for source, v in known]
    for table, df in tables.items():
        for number, row in enumerate(df.collect()):
            for column in df.columns:
                for text in _strings(row[column]):
                    cut = re.sub(PLACEHOLDER_PATTERN.lower(), "\0", _fold(text))
                    for source, v, pattern in values_of:
                        if v in cut and pattern.search(cut):
                            values[source, table, column].add(v)
                            rows[source, table, column].add(number)
    return {(*k, len(values[k]), len(rows[k])) for k in values}


def test_surviving_values_are_found(spark):
    people = [
        ("+1 (555) 010-2030", "Ana.Lopez@mail.example", "********"), ("(555) 010-2030", " ana.lopez@mail.example\t", "-=-=-=-="),
        ("5550102030", "ÉVA@mail.example", "[redacted:"), ("12345", "a b c", "!pass word!"), (None, "", "redacted:email"), ("555-0102", "555-0102", "_under_score_"),
    ]
    people = spark.createDataFrame(people, "phone string, email string, password string")
    texts = [
        "call +1 (555) 010-2030.", "x(555) 010-2030", "x (555) 010-2030x", "(555) 010-2030", "ANA.LOPEZ@MAIL.EXAMPLE, ana.lopez@mail.example", "ana.lopez@mail.examples",
        "éva@mail.example", "Éva@Mail.Example", "*********", "a********", "a ******** b", "********", "x-=-=-=-=-=", "[REDACTED:email]", "redacted:email", "[REDACTED:ssn", "!pass word!",
        "!!PASS word!!", "a!pass word!", "_under_score_", "__under_score__", "x_under_score_", "15550102030", "5550102030 5550102030", "a b c", "", None, "١5550102030", "555-0102",
    ]
    rows = spark.createDataFrame([(i, t, [(t, None)], {"555-0102": t}) for i, t in enumerate([*texts, *texts[:5]])], "id int, note string, items array<struct<a:string,b:string>>, attrs map<string,string>")
    other = spark.createDataFrame([(5550102030,)], "n long")
    known = known_values({"people": people}, {"people": ("phone", "email", "password")})
    pairs = {tuple(r) for r in known.collect()}
    assert ("people.email", "ana.lopez@mail.example") in pairs and not any(v in ("12345", "a b c", "") for _, v in pairs)
    got = residual_leaks(known, {"rows": rows, "other": other})
    want = _brute_leaks(pairs, {"rows": rows, "other": other})
    assert {tuple(r) for r in got.collect()} == want and len(want) == 9
    assert residual_leaks(known.limit(0), {"rows": rows}).count() == 0


def test_values_on_the_edge_of_a_block_are_found(spark, monkeypatch):
    monkeypatch.setattr(residual, "BLOCK", 16)
    known = spark.createDataFrame([("a", "(555) 010-20"), ("a", "ana@b.example"), ("b", "********")], "source string, value string")
    fillers = ["x " * n + value + tail for n in range(40) for value in ("(555) 010-20", "ana@b.example", "1ana@b.example", "********") for tail in ("", " y", "0")]
    rows = {"rows": spark.createDataFrame([(t,) for t in fillers], "note string").coalesce(1)}
    got = {tuple(r) for r in residual_leaks(known, rows).collect()}
    assert got == _brute_leaks({tuple(r) for r in known.collect()}, rows) and len(got) == 2


def test_words_that_are_no_known_value_are_dropped_where_they_are_found(spark):
    values = residual._hashed_values(spark.range(2000).selectExpr("'a' source", "concat('known', id) value"))
    texts = spark.range(20000).selectExpr("0 place", "id row", r"concat('\uffff', if(id < 3, 'known', 'other'), id, '\uffff') text")
    runs = residual._runs(texts, [(1, 0, 0, 6, 10)], residual._bloom_filter(values, 2000)).collect()
    assert {0, 1, 2} <= {r.row for r in runs} and len(runs) < 1000


def test_audit_of_the_shared_copy_matches_brute_force(spark, tiny, scratch_dir):
    got = {tuple(r) for r in audit_jobs.audit_residual_leaks(spark, tiny, scratch_dir).collect()}
    copy = {t: spark.read.parquet(f"{scratch_dir}/{t}") for t in audit_jobs.SEARCHED_TABLES}
    known = known_values({t: read_table(spark, tiny, t) for t in audit_jobs.KNOWN_COLUMNS}, audit_jobs.KNOWN_COLUMNS)
    assert got == _brute_leaks({tuple(r) for r in known.collect()}, copy)
    assert ("members.email", "members", "email") in {r[:3] for r in got}


def _fields(value, path=""):
    kinds = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    yield path, kinds.get(type(value), "number"), value
    for name, inner in value.items() if isinstance(value, dict) else ():
        yield from _fields(inner, f"{path}/{name.replace('~', '~0').replace('/', '~1')}")
    for inner in value if isinstance(value, list) else ():
        yield from _fields(inner, path)


def _brute_fields(bodies) -> dict:
    found = defaultdict(lambda: (set(), set(), set()))
    for number, (stored, redacted) in enumerate(bodies):
        try:
            fields = list(_fields(json.loads(stored or "")))
        except ValueError:
            continue
        for path, kind, _ in fields:
            found[path][0].add(kind)
            found[path][1].add(number)
        for path, _, value in _fields(json.loads(redacted)):
            found[path][2].update(re.findall(PLACEHOLDER_PATTERN, value) if isinstance(value, str) else ())
    return {path: (sorted(kinds), len(numbers), sorted(labels)) for path, (kinds, numbers, labels) in found.items()}


def test_json_fields(spark, odd):
    bodies = [
        '{"to": [{"mail": "a@b.example"}, 5, [true]], "a/b~c": null, "": {"": 1.5}}', '{"to": "x", "password": 12, "A": {}}', "[]", '"a@b.example"', "", None, "{", "[1] 2", "NaN",
        '{"\\ud800": 1, "a": "\\ud800 a@b.example"}',
    ]
    got = json_field_catalog(spark.createDataFrame([(b,) for b in bodies], "body string"), F.col("body"))
    assert {r.path: tuple(r)[1:] for r in got.collect()} == {
        "": (["array", "object", "string"], 5, ["email"]),
        "/to": (["array", "boolean", "number", "object", "string"], 2, []),
        "/to/mail": (["string"], 1, ["email"]),
        "/a~1b~0c": (["null"], 1, []),
        "/": (["object"], 1, []),
        "//": (["number"], 1, []),
        "/password": (["number"], 1, ["secret"]),
        "/A": (["object"], 1, []),
        "/\\ud800": (["number"], 1, []),
        "/a": (["string"], 1, ["email"]),
    }
    stored = read_table(spark, odd, "webhook_payloads").select("payload_id", F.col("body").alias("stored"))
    both = stored.join(redact_webhook_payloads(spark, odd).select("payload_id", "body"), "payload_id").select("stored", "body").collect()
    assert {r.path: tuple(r)[1:] for r in audit_jobs.catalog_webhook_fields(spark, odd).collect()} == _brute_fields(both)


def _brute_joinable(tables: dict) -> set[tuple]:
    columns = {}
    for table, df in tables.items():
        rows = df.collect()
        for name, kind in df.dtypes:
            if kind in ("tinyint", "smallint", "int", "bigint", "string"):
                cells = [r[name] for r in rows]
                held = set(cells) - {None}
                columns[table, name] = held, bool(cells) and len(held) == len(cells)
    return {
        (*column, *key, len(held), len(held & keys), len(keys))
        for column, (held, _) in columns.items() for key, (keys, is_key) in columns.items() if is_key and column != key and held & keys
    }


def test_joinable_columns(spark, odd):
    long = "x" * 60
    a = spark.createDataFrame([(1, "1", long), (2, "É", "é"), (3, "e", "e ")], "id int, code string, name string")
    b = spark.createDataFrame([(1, long, 1.0), (1, None, 2.0), (9, "é", 3.0)], "`a.id` long, name string, x double")
    tables = {"a": a, "b": b, "none": a.limit(0), "again": a.select(F.col("id").cast("byte").alias("id"))}
    want = _brute_joinable(tables)
    assert ("b", "a.id", "a", "id", 2, 1, 3) in want and ("b", "name", "a", "name", 2, 2, 3) in want
    assert {tuple(r) for r in joinable_columns(tables).collect()} == want
    stored = {t: read_table(spark, odd, t) for t in full_namespace(odd).tables}
    assert {tuple(r) for r in audit_jobs.find_joinable_columns(spark, odd).collect()} == _brute_joinable(stored)


def test_readers_of_sensitive_tables(spark, odd):
    statements = ["select * from Members m, public.app_logs", "select 'members' -- app_logs", "explain select * from members", "select * from members_old", "drop table members", None, "select 1"]
    log = spark.createDataFrame(list(enumerate(statements)), "ts int, sql_text string").withColumn("user_name", F.lit("ana"))
    held = spark.createDataFrame([("members", "ssn"), ("members", "email"), ("members", "email")], "table_name string, label string")
    assert [tuple(r) for r in sensitive_access(log, ["members", "app_logs"], held).collect()] == [("ana", "members", 2, 0, 1, ["email", "ssn"])]

    log = {r.stmt_id: r for r in read_table(spark, odd, "query_log").collect()}
    text = {r.stmt_id: r.normalized for r in normalize_logged_statements(spark, odd).collect()}
    labels, seen = defaultdict(set), defaultdict(list)
    for r in sensitive_columns(spark, odd).collect():
        labels[r.table_name].add(r.label)
    for r in screen_logged_statements(spark, odd).collect():
        for table in labels if r.allowed and r.lead_keyword not in ("EXPLAIN", "SHOW") else ():
            if table in re.split(r"\W+", text[r.stmt_id].lower()):
                seen[log[r.stmt_id].user_name, table].append(log[r.stmt_id].ts)
    want = {(*k, len(ts), min(ts), max(ts), tuple(sorted(labels[k[1]]))) for k, ts in seen.items()}
    assert {(*tuple(r)[:5], tuple(r.labels)) for r in audit_jobs.audit_sensitive_access(spark, odd).collect()} == want
