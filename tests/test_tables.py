"""Table, nested and JSON redaction."""

from __future__ import annotations

import json
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import functions as F

from scrubframe.functions.names import is_secret_name, is_switch_on
from scrubframe.operators import json_docs
from scrubframe.operators.json_docs import redact_json, split_document
from scrubframe.operators.redact import mask_secret_columns, redact_nested, redact_table
from scrubframe.plans import redaction_jobs as rj
from flat_rules import redacted, redacted_json

S = "[REDACTED:secret]"


def test_secret_names_match_by_substring():
    for name in ["db_password", "user_api_key", "oauth_token", "token_count", "is_secret", "PWD", "Access-Key", "credentials"]:
        assert is_secret_name(name), name
    for name in ["email", "city", "account_name", "keyring", "api"]:
        assert not is_secret_name(name), name


def test_switch_spellings():
    for v in ["on", "TRUE", "1", "Yes", True]:
        assert is_switch_on(v)
    for v in [None, "off", "", "y", " yes", False, "2"]:
        assert not is_switch_on(v)


def test_customers_are_scrubbed_and_ids_kept(spark):
    # Made-up customer rows for the test.
    stripe = "sk_live_" + "4eC39HqLyjWDarjtT1zdp7dc"
    jwt = "eyJhbGciOi" + ".eyJzdWIiOi" + ".sig_value1"
    df = spark.createDataFrame(
        [(1, "Ana", "ana@example.com", "(202) 555-0100", "123-45-6789", "4111 1111 1111 1111", stripe, jwt, "10.0.0.1")],
        "id int, name string, email string, phone string, ssn string, credit_card string, "
        "stripe_key string, session_jwt string, last_ip string",
    )
    row = redact_table(df, "on").first()
    assert (row.id, row.name) == (1, "Ana")
    assert (row.email, row.phone, row.ssn, row.credit_card) == (
        "[REDACTED:email]", "[REDACTED:phone]", "[REDACTED:ssn]", "[REDACTED:credit_card]")
    assert (row.stripe_key, row.session_jwt, row.last_ip) == (
        "[REDACTED:stripe_key]", "[REDACTED:jwt]", "[REDACTED:ipv4]")
    assert redact_table(df, "off").collect() == df.collect()


def test_secret_columns_are_masked_whatever_their_type(spark):
    df = spark.createDataFrame(
        [("x", 0, False, Decimal("1.50"), "a@b.example"), ("", None, None, None, None)],
        "pwd string, token_count int, is_secret boolean, secret_amount decimal(9,2), note string",
    )
    masked = mask_secret_columns(df)
    assert [f.dataType.simpleString() for f in masked.schema.fields][:4] == ["string"] * 4
    rows = masked.collect()
    assert tuple(rows[0]) == (S, S, S, S, "a@b.example")
    assert tuple(rows[1]) == ("", None, None, None, None)
    kept = mask_secret_columns(df, exclude=["token_count"])
    assert kept.schema["token_count"].dataType.simpleString() == "int"
    assert kept.first().token_count == 0


def test_repeated_column_names_are_redacted_by_position(spark):
    df = spark.createDataFrame([("a@b.example", "c@d.example")], "x string, y string").toDF("x", "x")
    out = redact_table(df, True)
    assert out.columns == ["x", "x"]
    assert tuple(out.first()) == ("[REDACTED:email]", "[REDACTED:email]")


NESTED_SCHEMA = (
    "id int, profile struct<email:string,password:string>, tokens array<string>, "
    "attrs map<string,string>, contacts array<struct<phone:string>>"
)


def test_nested_values_keep_shape(spark):
    rows = [
        (1, ("kim@example.org", "hunter22"), ["plain", None, "kim@example.org"],
         {"api_key": "abc", "note": "kim@example.org", "Auth-Token": ""}, [("(202) 555-0100",), (None,)]),
        (2, None, None, None, None),
        (3, (None, ""), [], {}, []),
    ]
    df = spark.createDataFrame(rows, NESTED_SCHEMA)
    out = {r.id: r for r in redact_nested(df).collect()}
    assert out[1].profile.email == "[REDACTED:email]" and out[1].profile.password == S
    assert out[1].tokens == ["plain", None, "[REDACTED:email]"]
    assert out[1].attrs == {"api_key": S, "note": "[REDACTED:email]", "Auth-Token": ""}
    assert [c.phone for c in out[1].contacts] == ["[REDACTED:phone]", None]
    assert out[2].profile is None and out[2].tokens is None and out[2].attrs is None and out[2].contacts is None
    assert out[3].profile.email is None and out[3].profile.password == ""
    assert redact_nested(df).schema == df.schema


def test_member_profiles_match_a_python_walk(spark, sf001):
    raw = {r.profile_id: r for r in spark.read.parquet(f"{sf001}/member_profiles.parquet").collect()}
    got = {r.profile_id: r for r in rj.redact_member_profiles(spark, sf001).collect()}
    assert raw.keys() == got.keys()
    for pid, r in raw.items():
        g = got[pid]
        if r.profile is None:
            assert g.profile is None
        else:
            p = r.profile
            assert g.profile.display_name == redacted(p.display_name)
            assert g.profile.email == redacted(p.email)
            assert g.profile.password == (p.password if not p.password else S)
            assert g.profile.recovery_phone == redacted(p.recovery_phone)
        assert g.tokens == (None if r.tokens is None else [redacted(t) for t in r.tokens])
        if r.attrs is None:
            assert g.attrs is None
        else:
            want = {k: (S if is_secret_name(k) and v else redacted(v)) for k, v in r.attrs.items()}
            assert g.attrs == want
        if r.contacts is None:
            assert g.contacts is None
        else:
            assert [tuple(c) for c in g.contacts] == [
                tuple(redacted(x) for x in c) for c in r.contacts
            ]


def test_json_split_round_trips():
    ok, parts, leaves = split_document('{"a": 1.50, "b": ["x", {"pwd": 0}], "a": "y"}')
    assert ok and leaves == ["x", "y"]
    rebuilt = parts[0] + json.dumps("x") + parts[1] + json.dumps("y") + parts[2]
    assert rebuilt == '{"a":1.50,"b":["x",{"pwd":"[REDACTED:secret]"}],"a":"y"}'
    assert split_document("{bad")[0] is False
    assert split_document("NaN")[0] is False
    assert split_document('"top"') == (True, ["", ""], ["top"])


def test_json_documents_match_a_python_walk(spark):
    # Made-up webhook bodies for the test.
    bodies = [
        '{"user": {"email": "kim@example.org", "password": "hunter22", "pwd": ""}, "n": 3}',
        '[{"api_token": 12, "is_secret": true, "secret_hint": null}, "call +44 20 7946 0000"]',
        '"kim@example.org"',
        '{"a": {"b": {"c": {"d": {"e": {"f": {"g": {"h": {"i": "192.0.2.1"}}}}}}}}}',
        '{"password": {"inner": "x@y.example", "token_count": 0}}',
        '{"truncated": "kim@example.org", ',
        "plain kim@example.org",
        None,
        '{"k": "caf\\u00e9 kim@example.org \\"q\\""}',
    ]
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "id int, body string")
    got = {r.id: r.out for r in df.select("id", redact_json(F.col("body")).alias("out")).collect()}
    for i, body in enumerate(bodies):
        expected = redacted_json(body)
        if body is None:
            assert got[i] is None
        elif isinstance(expected, str) and not _is_json(body):
            assert got[i] == expected
        else:
            assert json.loads(got[i]) == expected, body


def _is_json(text):
    try:
        json.loads(text)
        return True
    except ValueError:
        return False


def test_webhook_table_matches_a_python_walk(spark, sf001):
    raw = {r.payload_id: r for r in spark.read.parquet(f"{sf001}/webhook_payloads.parquet").collect()}
    got = {r.payload_id: r for r in rj.redact_webhook_payloads(spark, sf001).collect()}
    assert raw.keys() == got.keys()
    for pid, r in raw.items():
        g = got[pid]
        assert g.source == redacted(r.source)
        assert g.content_type == redacted(r.content_type)
        if r.body is None:
            assert g.body is None
        elif _is_json(r.body):
            assert json.loads(g.body) == redacted_json(r.body)
        else:
            assert g.body == redacted(r.body)


def test_conversations_and_event_props_match_python_model(spark, sf001):
    turns = {(r.conv_id, r.turn): r for r in spark.read.parquet(f"{sf001}/conversations.parquet").collect()}
    got = rj.redact_conversations(spark, sf001).collect()
    assert len(got) == len(turns)
    for r in got:
        raw = turns[(r.conv_id, r.turn)]
        assert (r.role, r.text) == (raw.role, redacted(raw.text))
    events = {r.event_id: r.props for r in spark.read.parquet(f"{sf001}/events.parquet").collect()}
    out = rj.redact_event_props(spark, sf001).collect()
    assert len(out) == len(events)
    for r in out:
        raw = events[r.event_id]
        if raw is None:
            assert r.props is None
        elif _is_json(raw):
            assert json.loads(r.props) == redacted_json(raw)
        else:
            assert r.props == redacted(raw)


def test_results_do_not_depend_on_partitioning(spark, odd):
    profiles = spark.read.parquet(f"{odd}/member_profiles.parquet")
    accounts = spark.read.parquet(f"{odd}/service_accounts.parquet")
    for df in (profiles, accounts):
        one = redact_table(df.coalesce(1), True)
        many = redact_table(df.repartition(7), True)
        assert sorted(map(repr, one.collect())) == sorted(map(repr, many.collect()))


def test_rows_nulls_and_names_are_kept(spark, odd):
    for name in ("members", "service_accounts", "member_profiles", "query_log"):
        raw = spark.read.parquet(f"{odd}/{name}.parquet")
        out = redact_table(raw, True)
        assert out.columns == raw.columns
        assert out.count() == raw.count()
        nulls = [F.count(F.when(F.col(f"`{c}`").isNull(), 1)).alias(c) for c in raw.columns]
        assert out.agg(*nulls).first() == raw.agg(*nulls).first()


def test_json_documents_are_split_a_block_at_a_time(monkeypatch):
    held, as_arrow = [], json_docs._as_arrow
    monkeypatch.setattr(json_docs, "BLOCK", 50)
    monkeypatch.setattr(json_docs, "_as_arrow", lambda documents: held.append(len(documents)) or as_arrow(documents))
    texts = ['{"a": "x"}', None, "{bad"] * 40
    got = json_docs._split_documents.func(pa.array(texts)).to_pylist()
    assert [tuple(r.values()) for r in got] == [split_document(t) for t in texts]
    assert max(held) <= 12
