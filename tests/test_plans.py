"""Physical plans: the scrub stays on the JVM, prunes columns and avoids needless shuffles."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from scrubframe.functions.statements import normalize_sql
from scrubframe.functions.text import redact_text
from scrubframe.operators.redact import redact_table, scrub_text_columns
from scrubframe.operators.screening import screen_statements
from scrubframe.plans import redaction_jobs as rj
from scrubframe.sources.namespace import Namespace, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_redaction_runs_without_python_or_shuffle(spark, sf001):
    members = read_table(spark, sf001, "members")
    for df in [
        members.select(redact_text("notes")),
        redact_table(members, True),
        scrub_text_columns(members, ["notes", "email"]),
        screen_statements(read_table(spark, sf001, "query_log")),
        read_table(spark, sf001, "query_log").select(normalize_sql(F.col("sql_text"))),
    ]:
        plan = _plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan
        assert "Exchange" not in plan
        assert "WholeStageCodegen" in plan or "*(" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(rj.redact_documents(spark, sf001))
    assert "n_chars" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_member_filter_reaches_the_scan(spark, sf001):
    plan = _plan(rj.member_exposure(spark, sf001))
    assert "PushedFilters: [IsNotNull(member_id)]" in plan


def test_rule_chain_runs_once_per_row(spark, sf001):
    for df in [rj.log_leak_trend(spark, sf001), rj.member_exposure(spark, sf001), rj.sensitive_columns(spark, sf001)]:
        optimized = df._jdf.queryExecution().optimizedPlan().toString()
        assert "Filter (size(regexp" not in optimized


def test_named_scan_refuses_malformed_names(spark, sf001):
    ns = Namespace(sf001, ("members",))
    assert ns.scan(spark, "public.members").count() > 0
    for bad in ["members;drop", "a.b.c", "mem bers"]:
        with pytest.raises(ValueError):
            ns.scan(spark, bad)
    with pytest.raises(KeyError):
        ns.scan(spark, "other.members")


@pytest.mark.parametrize("job", [rj.redact_documents, rj.redact_members, rj.redact_query_log, rj.members_redaction_report, rj.members_change_summary])
def test_generated_methods_stay_small_enough_to_be_compiled(spark, sf001, job):
    # The JVM interprets methods of more than 8,000 bytes. Projections outside the listed stages are split by Spark itself.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        stages = job(spark, sf001)._jdf.queryExecution().debug().codegenToSeq()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
    assert sizes and all(0 < size <= 8000 for size in sizes)
