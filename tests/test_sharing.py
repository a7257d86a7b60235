"""Jobs and operators that hand data to outside readers. All names and secrets are made up for the tests."""

from __future__ import annotations

import json
import os
from hashlib import md5, sha256

from pyspark.sql import functions as F

from scrubframe.functions.html_text import decode
from scrubframe.operators.credentials import CREDENTIAL_RULES, credential_register, credentials_found
from scrubframe.operators.redact import redact_table
from scrubframe.operators.sampling import seeded_order
from scrubframe.plans import inspection_jobs, sharing_jobs
from scrubframe.plans.redaction_jobs import redact_members
from scrubframe.sources.catalog import stored_tables

AWS = "AKIA" + "ABCDEFGHIJKLMNOP"
SLACK = "xoxb-" + "a1" * 12


def test_character_references_are_decoded_once():
    for given, wanted in {
        "token = &quot;hunter22&quot;": 'token = "hunter22"',
        "&amp;quot; &amp;amp;": "&quot; &amp;",
        "a & b &; &# &#x; &nosuch; &": "a & b &; &# &#x; &nosuch; &",
        "&lt&copy2 &notit; &notin;": "<©2 ¬it; ∉",
        "&#65;&#x41&#0;&#xD800;&#x110000;&#1;&#128;&#129;": "AA���\x01€\x81",
        "&#" + "0" * 50 + "65;&#" + "9" * 5000 + ";": "A�",
    }.items():
        assert decode(given) == wanted


def test_credentials_are_registered_by_fingerprint(spark):
    notes = [(1, f"{AWS} and {AWS}", {"k": SLACK}, [(AWS,)]), (1, f"{AWS} and {AWS}", {"k": SLACK}, [(AWS,)]), (2, AWS.lower(), None, None), (3, None, {SLACK: "x"}, [None])]
    first = spark.createDataFrame(notes, "id int, note string, attrs map<string,string>, items array<struct<v:string>>")
    other = spark.createDataFrame([(1, f"<{SLACK}>", 5)], "id int, body string, n int")
    got = {r.label: tuple(r)[1:] for r in credential_register({"a": first, "b": other}).collect()}
    assert got == {
        "aws_access_key": (sha256(AWS.encode()).hexdigest(), ["a.items", "a.note"], 1),
        "slack_token": (sha256(SLACK.encode()).hexdigest(), ["a.attrs", "b.body"], 2),
    }


def test_each_credential_rule_runs_once_for_a_text(spark):
    found = credentials_found(spark.createDataFrame([(1, AWS)], "id int, note string"), "a")
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all(") == len(CREDENTIAL_RULES)


def test_seeded_order_is_the_order_of_hashes(spark):
    rows = spark.range(500).withColumn("text", F.lit("x"))
    wanted = sorted(range(500), key=lambda i: (md5(f"7:{i}".encode()).hexdigest(), i))
    ranked = seeded_order(rows, "id", 7)
    assert ranked.columns == ["draw_rank", "id", "text"]
    assert [r.id for r in ranked.orderBy("draw_rank").collect()] == wanted
    assert [r.draw_rank for r in ranked.orderBy("draw_rank").collect()] == list(range(1, 501))
    assert seeded_order(rows.limit(0), "id").count() == 0


def test_variant_columns_are_scrubbed_at_any_depth(spark):
    deep = '{"a":' * 200 + '{"password": "hunter22", "n": [1, null, "ana@mail.example.com"]}' + "}" * 200
    rows = spark.createDataFrame([(1, deep), (2, None), (3, "null"), (4, '"x"')], "id int, body string")
    out = redact_table(rows.select("id", F.parse_json("body").alias("doc")))
    assert dict(out.dtypes)["doc"] == "variant"
    found = {r.id: r.text for r in out.select("id", F.to_json("doc").alias("text")).collect()}
    assert (found[2], found[3], found[4]) == (None, "null", '"x"')
    value = json.loads(found[1])
    for _ in range(200):
        value = value["a"]
    assert value == {"password": "[REDACTED:secret]", "n": [1, None, "[REDACTED:email]"]}


def test_webhook_bodies_are_loaded_or_quarantined(spark, scratch_dir):
    bodies = ['{"pwd": "hunter22", "pwd": "hunter23"}', None, "", "{bad ana@mail.example.com", "{} x", "null", "[1.50]", "[" * 3000 + "]" * 3000]
    hooks = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "payload_id long, body string")
    hooks = hooks.select("payload_id", F.lit("2026-01-01").cast("timestamp_ntz").alias("received_at"), F.lit("crm").alias("source"), F.lit("json").alias("content_type"), "body")
    hooks.write.parquet(f"{scratch_dir}/webhook_payloads.parquet")
    out = sharing_jobs.load_variant_documents(spark, scratch_dir, f"{scratch_dir}/out")
    got = {r.payload_id: r.document for r in out.collect()}
    assert got == {0: '{"pwd":"[REDACTED:secret]"}', 1: None, 5: "null", 6: "[1.5]"}
    assert dict(spark.read.parquet(f"{scratch_dir}/out/documents").dtypes)["document"] == "variant"
    kept = {r.payload_id: r.body for r in spark.read.parquet(f"{scratch_dir}/out/quarantine").collect()}
    assert kept == {2: "", 3: "{bad [REDACTED:email]", 4: "{} x", 7: bodies[7]}


def test_member_records_gather_all_tables(spark, tiny, scratch_dir):
    out = {r.member_id: r for r in sharing_jobs.write_member_context(spark, tiny, scratch_dir + "/out").collect()}
    members = {r.member_id: r for r in redact_members(spark, tiny).collect()}
    logs: dict = {}
    for r in spark.read.parquet(f"{tiny}/app_logs.parquet").select("member_id", "log_id", "ts").collect():
        logs.setdefault(r.member_id, {})[r.log_id] = r.ts
    profiles: dict = {}
    for r in spark.read.parquet(f"{tiny}/member_profiles.parquet").select("member_id", "profile_id").collect():
        profiles.setdefault(r.member_id, []).append(r.profile_id)
    assert out.keys() == members.keys()
    for key, r in out.items():
        own = logs.get(key, {})
        assert (r.full_name, r.email, r.notes) == (members[key].full_name, members[key].email, members[key].notes)
        assert (r.log_records, r.last_log_ts) == (len(own), max(own.values(), default=None))
        assert [p.profile_id for p in r.profiles] == sorted(profiles.get(key, []))
        assert all(a.db_password in (None, "", "[REDACTED:secret]") for a in r.accounts)
        assert r.leaked_labels == sorted(r.leaked_labels)


def test_found_tables_are_published_redacted(spark, scratch_dir):
    folder, target = f"{scratch_dir}/data", f"{scratch_dir}/safe"
    people = spark.createDataFrame([(1, "ana@mail.example.com", 7)], "id int, contact string, token_count int")
    people.write.parquet(f"{folder}/people.parquet")
    spark.range(3).coalesce(1).write.parquet(f"{folder}/numbers.parquet")
    assert stored_tables(spark, folder) == ["numbers", "people"]
    for _ in range(2):
        rows = [tuple(r) for r in sharing_jobs.publish_safe_catalog(spark, folder, target).collect()]
        assert rows == [
            ("safe", "numbers", [("id", "bigint")], 3, None),
            ("safe", "people", [("id", "int"), ("contact", "string"), ("token_count", "string")], 1, "email, secret"),
        ]
    assert tuple(spark.table("safe.people").first()) == (1, "[REDACTED:email]", "[REDACTED:secret]")
    assert os.path.isdir(f"{target}/people")


def test_key_lists_of_different_length_are_reported(spark, tiny):
    specs = [
        (1, "foreign", "app_logs", ["member_id"], "members", None),
        (2, "foreign", "app_logs", ["member_id", "log_id"], "members", ["member_id"]),
        (3, "foreign", "app_logs", ["member_id"], "members", ["nope", "member_id"]),
        (4, "foreign", "app_logs", ["member_id"], "members", ["member_id"]),
    ]
    specs = spark.createDataFrame(specs, "spec_id int, kind string, table_name string, key_columns array<string>, ref_table string, ref_columns array<string>")
    got = inspection_jobs.verify_declared_keys(spark, specs, inspection_jobs.full_namespace(tiny))
    assert {r.spec_id: r.status for r in got.collect()} == {1: "length_mismatch", 2: "length_mismatch", 3: "unknown_column", 4: "ok"}
