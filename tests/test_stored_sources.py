"""Catalog schemas, drawn rows, keys counted together, arrays of Variants and widening streams. All values are made up for the tests."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from scrubframe.operators.keys import KeyCheck, check_keys, foreign_key_summary, primary_key_summary
from scrubframe.operators.redact import redact_table
from scrubframe.operators.sampling import draw_positions, sample_stored_rows
from scrubframe.plans import redaction_jobs, sharing_jobs
from scrubframe.sources import catalog
from scrubframe.sources.namespace import DECLARED_SCHEMAS, read_table
from scrubframe.sources.session_catalog import catalog_namespace, describe_relations
from scrubframe.streaming.log_streams import StreamPaths, redacted_log, start_log_redaction


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    spark.sql(f"CREATE SCHEMA shop LOCATION '{tmp_path_factory.mktemp('shop')}'")
    spark.sql("CREATE TABLE shop.people (id BIGINT COMMENT 'key', state VARCHAR(20) DEFAULT 'new', tags ARRAY<STRING>) USING parquet COMMENT 'ask ana@mail.example.com'")
    spark.sql("INSERT INTO shop.people (id) VALUES (1), (2), (2)")
    spark.sql("CREATE VIEW shop.some_people COMMENT 'a view' AS SELECT id, state FROM shop.people WHERE id > 1")
    spark.range(1).createOrReplaceTempView("passing")
    yield "shop"
    spark.sql("DROP SCHEMA shop CASCADE")


def test_catalog_relations_are_described(spark, shop):
    rows = {r.table_name: r for r in describe_relations(spark, shop).collect()}
    assert rows.keys() == {"people", "some_people"}
    people, view = rows["people"], rows["some_people"]
    assert (people.row_count, people.comment, view.row_count, view.comment) == (3, "ask ana@mail.example.com", 2, "a view")
    assert [tuple(c) for c in people.columns] == [("id", "bigint", True, None, None), ("state", "varchar(20)", True, "'new'", 20), ("tags", "array<string>", True, None, None)]
    assert [tuple(c) for c in view.columns] == [("id", "bigint", True, None, None), ("state", "varchar(20)", True, None, 20)]


def test_catalog_schema_works_as_a_namespace(spark, shop):
    listed = catalog.list_tables(spark, catalog_namespace(spark, shop), redact=True).collect()
    assert [(r.name, r.row_estimate, r.row_estimate_exact, r.comment) for r in listed] == [("people", 3, True, "ask [REDACTED:email]"), ("some_people", 2, True, "a view")]
    assert listed[0].size_bytes > 0 and listed[1].size_bytes is None
    spark.sql("ANALYZE TABLE shop.people COMPUTE STATISTICS")
    listed = catalog.list_tables(spark, catalog_namespace(spark, shop)).collect()
    assert [(r.row_estimate, r.row_estimate_exact) for r in listed] == [(3, False), (2, True)]
    specs = spark.createDataFrame([(1, "primary", "people", ["id"], None, None)], DECLARED_SCHEMAS["key_specs"])
    about = catalog.describe_table(spark, catalog_namespace(spark, shop), "shop.people", specs).first()
    assert (about.table_name, about.primary_key, len(about.sample_rows)) == ("shop.people", ["id"], 2)


def test_rows_drawn_by_position(spark, scratch_dir):
    spark.range(997).repartition(40).write.parquet(f"{scratch_dir}/my rows")
    stored = spark.read.parquet(f"{scratch_dir}/my rows")
    ids = [r.id for r in sample_stored_rows(stored, 10).collect()]
    assert len(set(ids)) == 10 and {r.id for r in stored.collect()} >= set(ids)
    assert len(sample_stored_rows(stored, 2000, cap=2000).distinct().collect()) == 997
    assert sample_stored_rows(stored, 0).count() == 0
    drawn = sample_stored_rows(stored, 3)
    drawn.collect()
    assert "file_path" in drawn._jdf.queryExecution().executedPlan().toString()


def test_every_row_is_equally_likely():
    rng, sizes, seen = random.Random(3), {"a": 1, "b": 3, "c": 8}, Counter()
    for _ in range(12_000):
        files = [(name, n, rng.expovariate(n)) for name, n in sizes.items()]
        drawn = draw_positions(sorted(files, key=lambda f: f[2])[:4], 4, rng)
        seen.update((name, place) for name, places in drawn.items() for place in places)
    assert len(seen) == 12 and sum(seen.values()) == 48_000
    assert all(abs(n - 4000) < 250 for n in seen.values())


def test_keys_counted_together_equal_keys_counted_alone(spark):
    rng = random.Random(8)
    value = lambda: rng.choice([None, *range(9)])
    child = spark.createDataFrame([(value(), str(value()), value()) for _ in range(200)], "a int, b string, c long").repartition(5)
    parent = spark.createDataFrame([(i, str(i % 4)) for i in (1, 2, 2, 3, 5)] + [(None, "1")], "p long, q string")
    tables = {"child": child, "parent": parent, "none": child.limit(0)}
    checks = [
        KeyCheck(1, "child", ("a",)), KeyCheck(2, "child", ("a", "b", "c")), KeyCheck(3, "parent", ("p",)), KeyCheck(4, "none", ("a",)),
        KeyCheck(5, "child", ("a",), "parent", ("p",)), KeyCheck(6, "child", ("a", "b"), "parent", ("p", "q")), KeyCheck(7, "child", ("a",), "none", ("c",)),
    ]
    joined = check_keys(tables, checks)
    found = {r.number: r for r in joined.collect()}
    assert found.keys() == {1, 2, 3, 5, 6, 7}
    for k in checks:
        if k.table != "none" and k.parent is None:
            alone = primary_key_summary(tables[k.table], k.columns).first()
            assert (found[k.number].rows, found[k.number].null_key_rows, found[k.number].duplicate_keys) == tuple(alone)[:3]
        elif k.table != "none":
            alone = foreign_key_summary(tables[k.table], k.columns, tables[k.parent], k.parent_columns).first()
            assert (found[k.number].rows, found[k.number].null_key_rows, found[k.number].orphan_rows) == tuple(alone)[:3]


def test_declared_keys_need_one_scan_a_table(spark, tiny):
    from scrubframe.plans.inspection_jobs import verify_key_specs

    plan = verify_key_specs(spark, tiny)._jdf.queryExecution().optimizedPlan().toString()
    named = ["member_id", "log_id"]
    assert plan.count("Relation [") <= 13 and all(n in plan for n in named)


def test_variants_inside_arrays_and_maps(spark):
    body = '{"password": "hunter22", "to": ["ana@mail.example.com", 5]}'
    rows = spark.createDataFrame([(1, body), (2, None)], "id int, body string")
    doc = F.parse_json("body")
    made = rows.select("id", F.array(doc, F.parse_json(F.lit("1.5"))).alias("docs"), F.create_map(F.lit("api_key"), F.parse_json(F.lit('"k1"')), F.lit("x"), doc).alias("named"), F.array(F.struct(doc.alias("d"), F.lit(7).alias("token_count"))).alias("held"))
    out = redact_table(made)
    assert [t for _, t in out.dtypes] == ["int", "array<variant>", "map<string,variant>", "array<struct<d:variant,token_count:string>>"]
    clean = {"password": "[REDACTED:secret]", "to": ["[REDACTED:email]", 5]}
    got = out.selectExpr("id", "transform(docs, d -> to_json(d)) docs", "transform_values(named, (k, v) -> to_json(v)) named", "to_json(held[0].d) d", "held[0].token_count n").orderBy("id").collect()
    assert [json.loads(d) for d in got[0].docs] == [clean, 1.5] and json.loads(got[0].d) == clean and got[0].n == "[REDACTED:secret]"
    assert json.loads(got[0].named["x"]) == clean and json.loads(got[0].named["api_key"]) == "[REDACTED:secret]"
    with pytest.raises(ValueError, match="binary"):
        redact_table(rows.select(F.array(F.struct(doc.alias("d"), F.encode("body", "utf-8").alias("b"))).alias("x")))


def test_history_of_webhooks_by_member(spark, scratch_dir):
    about = lambda n, extra="": f'{{"data": {{"customer": {{"id": {n}}}}}{extra}}}'
    bodies = [(1, 3, about(7)), (2, 1, about("7.0", ', "mail": "ana@mail.example.com"')), (3, 2, about('"7"')), (4, 2, about(9)), (5, 2, None), (6, 2, "no " + about(7)), (7, 1, about(7)), (8, 1, "[1]")]
    hooks = spark.createDataFrame(bodies, "payload_id long, day int, body string")
    at = F.expr("timestamp_ntz'2026-01-01' + make_dt_interval(day)")
    hooks.select("payload_id", at.alias("received_at"), F.lit("crm").alias("source"), F.lit("json").alias("content_type"), "body").write.parquet(f"{scratch_dir}/webhook_payloads.parquet")
    members = spark.createDataFrame([(7,), (8,)], "member_id long")
    others = [part.strip().split(" ") for part in DECLARED_SCHEMAS["members"].split(",")][1:]
    members.selectExpr("member_id", *(f"CAST(NULL AS {kind}) AS {name}" for name, kind in others)).write.parquet(f"{scratch_dir}/members.parquet")
    out = sharing_jobs.write_member_webhooks(spark, scratch_dir, f"{scratch_dir}/out").collect()
    assert [(r.member_id, r.payloads, r.first_received_at.day, r.last_received_at.day) for r in out] == [(7, 3, 2, 4)]
    found = [json.loads(d) for d in out[0].documents]
    assert [d.get("mail") for d in found] == ["[REDACTED:email]", None, None] and all(d["data"]["customer"]["id"] == 7 for d in found)
    assert dict(spark.read.parquet(f"{scratch_dir}/out").dtypes)["documents"] == "array<variant>"


def test_stream_stops_at_an_undeclared_column_and_goes_on(spark, tiny, scratch_dir):
    logs = read_table(spark, tiny, "app_logs").where("log_id % 9 = 0")
    folder, paths = f"{scratch_dir}/in", StreamPaths(f"{scratch_dir}/progress", f"{scratch_dir}/sink")
    table = f"{folder}/app_logs.parquet"
    logs.where("member_id IS NULL").coalesce(1).write.parquet(table)
    start_log_redaction(spark, folder, paths).awaitTermination()
    before = redacted_log(spark, paths).count()
    assert before == logs.where("member_id IS NULL").count() > 0
    logs.where("member_id IS NOT NULL").withColumn("detail", F.col("message")).coalesce(1).write.mode("append").parquet(table)
    with pytest.raises(StreamingQueryException, match="detail string"):
        start_log_redaction(spark, folder, paths).awaitTermination()
    assert redacted_log(spark, paths).count() == before
    wider = DECLARED_SCHEMAS["app_logs"] + ", detail STRING"
    start_log_redaction(spark, folder, paths, schema=wider).awaitTermination()
    out = redacted_log(spark, paths, wider)
    wanted = redaction_jobs.redact_log_messages(spark, tiny).join(logs.select("log_id").distinct(), "log_id")
    clean = {r.log_id: r.message for r in wanted.collect()}
    rows = out.collect()
    assert Counter(r.log_id for r in rows) == Counter(r.log_id for r in logs.collect())
    assert all(r.message == clean[r.log_id] and r.detail == (None if r.member_id is None else r.message) for r in rows)


def test_published_catalog_follows_the_folder(spark, scratch_dir):
    folder, target = f"{scratch_dir}/data", f"{scratch_dir}/safe"
    account = spark.createDataFrame([(1, "ana@mail.example.com")], "member_id long, pager string")
    account.write.parquet(f"{folder}/members.parquet")
    spark.range(2).write.parquet(f"{folder}/gone.parquet")
    first = sharing_jobs.publish_safe_catalog(spark, folder, target).collect()
    assert [(r.table_name, r.comment) for r in first] == [("gone", None), ("members", "email")]
    again = f"{scratch_dir}/data2"
    account.withColumn("desk", F.lit("call 212-555-0100")).write.parquet(f"{again}/members.parquet")
    spark.createDataFrame([(True,)], "b boolean").write.parquet(f"{again}/added.parquet")
    rows = sharing_jobs.publish_safe_catalog(spark, again, target).collect()
    assert [(r.table_name, r.row_count, r.comment) for r in rows] == [("added", 1, None), ("members", 1, "email, phone")]
    assert sorted(t.name for t in spark.catalog.listTables("safe") if not t.isTemporary) == ["added", "members"]
    assert spark.table("safe.members").first().desk == "call [REDACTED:phone]"
