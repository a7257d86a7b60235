"""The text rules: exact cases, near misses, ordering effects and agreement with a Python model."""

from __future__ import annotations

import time

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scrubframe.functions.rules import LABELS, RULES, select_rules
from scrubframe.functions.text import apply_rule, email_addresses, redact_text, redact_value
from flat_rules import redacted


def P(label: str) -> str:
    return f"[REDACTED:{label}]"


# Credential-shaped values below are built by concatenation and made up for the test.
PEM_BEGIN = "-----BEGIN " + "RSA PRIVATE KEY-----"
PEM_END = "-----END " + "RSA PRIVATE KEY-----"
HITS = [
    ("private_key", PEM_BEGIN + "\n" + "a" * 8 + "\n" + PEM_END, P("private_key")),
    ("jwt", "eyJ" + "a" * 8 + ".eyJ" + "b" * 8 + "." + "c" * 8, P("jwt")),
    ("anthropic_key", "sk-ant-" + "a" * 20, P("anthropic_key")),
    ("openai_key", "sk-proj-" + "a" * 20, P("openai_key")),
    ("stripe_key", "rk_test_" + "a" * 20, P("stripe_key")),
    ("github_token", "gho_" + "a" * 36, P("github_token")),
    ("slack_token", "xoxp-" + "a" * 20, P("slack_token")),
    ("aws_access_key", "AKIA" + "Z" * 16, P("aws_access_key")),
    ("google_api_key", "AIza" + "a" * 35, P("google_api_key")),
    ("google_oauth", "ya29." + "a" * 20, P("google_oauth")),
    ("secret", "db_pwd='" + "a" * 6 + "'", "db_pwd='" + P("secret") + "'"),
    ("bearer_token", "Bearer " + "a" * 20, P("bearer_token")),
    ("credit_card", "4000 0000 0000 0002", P("credit_card")),
    ("ssn", "000-12-3456", P("ssn")),
    ("email", "kim@example.org", P("email")),
    ("phone_intl", "+1 (202) 555-0100", P("phone")),
    ("phone_us", "(202) 555-0100", P("phone")),
    ("ipv4", "192.0.2.1", P("ipv4")),
    ("ipv6", "2001:db8::1", P("ipv6")),
]
NEAR_MISSES = [
    ("private_key", PEM_BEGIN + "\n" + "a" * 8),
    ("jwt", "eyJ" + "a" * 8 + ".eyJ" + "b" * 8),
    ("anthropic_key", "sk-ant-" + "a" * 19),
    ("openai_key", "sk-proj-" + "a" * 19),
    ("stripe_key", "rk_test_" + "a" * 19),
    ("github_token", "gho_" + "a" * 35),
    ("slack_token", "xoxp-" + "a" * 19),
    ("aws_access_key", "AKIA" + "Z" * 15),
    ("aws_access_key", "AKIA" + "Z" * 17),
    ("google_api_key", "AIza" + "a" * 34),
    ("google_api_key", "AIza" + "a" * 36),
    ("google_oauth", "ya29." + "a" * 19),
    ("secret", "db_pwd='" + "a" * 5 + "'"),
    ("bearer_token", "Bearer " + "a" * 19),
    ("credit_card", "1" * 12),
    ("credit_card", "1" * 20),
    ("ssn", "000123456"),
    ("email", "kim@localhost"),
    ("phone_intl", "+12"),
    ("phone_us", "2025550100"),
    ("ipv4", "192.0.2"),
    ("ipv6", "Store::Timeout"),
]
BENIGN = [
    "connect to db.internal:5432 now",
    "2020 2021 2022",
    "com.example.app.Main started",
    "id 123e4567-e89b-12d3-a456-426614174000",
    "color=blue size=large",
    "plain words only",
]


def _one(spark, value, column_fn):
    return spark.createDataFrame([(value,)], "t string").select(column_fn(F.col("t")).alias("r")).first().r


@pytest.mark.parametrize("rule,payload,expected", HITS, ids=[h[0] for h in HITS])
def test_each_rule_replaces_its_shape(spark, rule, payload, expected):
    assert _one(spark, payload, lambda c: apply_rule(c, rule)) == expected
    assert _one(spark, f"x {payload} y", lambda c: apply_rule(c, rule)) == f"x {expected} y"


@pytest.mark.parametrize("rule,payload", NEAR_MISSES, ids=[n[0] for n in NEAR_MISSES])
def test_near_misses_stay(spark, rule, payload):
    assert _one(spark, payload, lambda c: apply_rule(c, rule)) == payload


@pytest.mark.parametrize("text", BENIGN)
def test_benign_text_survives_full_chain(spark, text):
    assert _one(spark, text, redact_text) == text


def test_null_and_empty_are_unchanged(spark):
    rows = spark.createDataFrame([(None,), ("",)], "t string").select(redact_text("t").alias("r")).collect()
    assert [r.r for r in rows] == [None, ""]


def test_later_rules_rewrite_earlier_placeholders(spark):
    # Made-up vendor key behind a secret-named key.
    text = "api_key=" + "sk_live_" + "a" * 24
    assert _one(spark, text, redact_text) == "api_key=" + P("secret")


def test_one_pass_is_not_always_stable(spark):
    once = _one(spark, "pwd=a@b.c", redact_text)
    assert once == "pwd=" + P("email")
    assert _one(spark, once, redact_text) == "pwd=" + P("secret")


def test_over_redaction_is_kept(spark):
    assert _one(spark, "at 12:30:45", redact_text) == "at " + P("ipv6")
    assert _one(spark, "version 1.2.3.4", redact_text) == "version " + P("ipv4")
    assert _one(spark, "ts 1767226326000", redact_text) == "ts " + P("credit_card")


def test_card_ends_at_first_boundary_after_thirteen_digits(spark):
    assert _one(spark, "1111 1111 1111 1 1111 1", lambda c: apply_rule(c, "credit_card")) == P(
        "credit_card"
    ) + " 1111 1"


def test_email_start_follows_unicode_boundaries(spark):
    # A letter outside ASCII before the local part moves the start to the next boundary.
    assert _one(spark, "ü林.thadas32@corp.example.net", redact_text) == "ü林" + P("email")
    assert _one(spark, "éab@x.example", lambda c: apply_rule(c, "email")) == "éab@x.example"
    assert _one(spark, "x@a.b.-y@c.d", lambda c: apply_rule(c, "email")) == P("email") * 2


def test_email_extraction_returns_the_address(spark):
    got = _one(spark, "to kim@example.org and LEE@Example.ORG.", email_addresses)
    assert got == ["kim@example.org", "LEE@Example.ORG"]


def test_html_escaped_quotes_escape_the_secret_rule(spark):
    text = "token = &quot;abcdefgh&quot;"
    assert _one(spark, text, lambda c: apply_rule(c, "secret")) == text


def test_label_subset_keeps_list_order():
    assert [r.name for r in select_rules(["phone", "email"])] == ["email", "phone_intl", "phone_us"]
    with pytest.raises(ValueError):
        select_rules(["nope"])
    assert len(LABELS) == 18 and len(RULES) == 19


# Invented values and the placeholder that each becomes in running text.
PLANTED = [
    ("eyJhbGciOi.eyJzdWIiOi.c2lnbmF0dXJl", "jwt"),
    ("sk-ant-" + "a1B2-" * 5, "anthropic_key"),
    ("sk-proj-" + "Ab3" * 8, "openai_key"),
    ("rk_test_" + "Zy9" * 8, "stripe_key"),
    ("ghs_" + "k4" * 20, "github_token"),
    ("xoxb-" + "12ab-" * 5, "slack_token"),
    ("AKIA" + "ABCD1234" * 2, "aws_access_key"),
    ("AIza" + "b" * 35, "google_api_key"),
    ("ya29." + "c.d" * 8, "google_oauth"),
    ("4111 1111-1111 1111", "credit_card"),
    ("1234567890123", "credit_card"),
    ("900-12-3456", "ssn"),
    ("first.last+tag@mail-host.example.co", "email"),
    ("a@" + "b." * 300 + "example", "email"),
    ("+49 (30) 5550 1234", "phone"),
    ("(212) 555-0100", "phone"),
    ("10.20.30.40", "ipv4"),
    ("2001:db8::7", "ipv6"),
]
FILLER = ["the", "report,", "straße", "of", "中文", "(see", "below)", "v2", "at", "noon.", "é", "x_y", "99", "\n", "—"]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(st.lists(st.one_of(st.sampled_from(FILLER), st.sampled_from(PLANTED)), max_size=12), min_size=20, max_size=20))
def test_planted_values_are_replaced_and_nothing_else(spark, batch):
    # A word after each value keeps neighbouring numbers from joining.
    texts = [" und ".join(x if isinstance(x, str) else x[0] for x in items) for items in batch]
    want = [" und ".join(x if isinstance(x, str) else P(x[1]) for x in items) for items in batch]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    assert [r.r for r in df.select("i", redact_text("t").alias("r")).orderBy("i").collect()] == want


def test_addresses_of_any_length_are_replaced_whole(spark):
    long = "a@" + "b." * 40_000 + "example"
    assert _one(spark, f"to {long} now", redact_text) == f"to {P('email')} now"
    assert _one(spark, "a@b.co-m_x c@d.e.f_", redact_text) == f"{P('email')}-m_x {P('email')}.f_"


def test_hostile_long_runs_finish(spark):
    hostile = [
        "a." * 50_000,
        "1:" * 50_000,
        "1 " * 50_000,
        "tokentoken" * 10_000 + "=x",
        "a@" + "b." * 40_000 + "c",
        "-" * 100_000,
    ]
    df = spark.createDataFrame([(t,) for t in hostile], "t string")
    start = time.time()
    out = df.select(F.length(redact_text("t")).alias("n")).collect()
    assert len(out) == len(hostile)
    assert time.time() - start < 120


def test_staged_jobs_agree_with_the_plain_chain(spark, sf001, odd):
    from scrubframe.plans import redaction_jobs as rj

    for folder in (sf001, odd):
        raw = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
        for row in rj.redact_documents(spark, folder).collect():
            assert row.text == redacted(raw[row.doc_id])
        pages = {r.page_id: r for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
        for row in rj.redact_pages_html(spark, folder).collect():
            assert (row.url, row.html) == (redacted(pages[row.page_id].url), redacted(pages[row.page_id].html))
        logs = spark.read.parquet(f"{folder}/app_logs.parquet").select("log_id", "message").collect()
        want = sorted((r.log_id, redacted(r.message) or "") for r in logs)
        got = sorted((r.log_id, r.message or "") for r in rj.redact_log_messages(spark, folder).collect())
        assert got == want
        subset = sorted((r.log_id, r.message or "") for r in rj.redact_log_labels(spark, folder).collect())
        assert subset == sorted((r.log_id, redacted(r.message, {"email", "phone"}) or "") for r in logs)
