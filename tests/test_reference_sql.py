"""Queries compared with their DuckDB reference SQL on whole tables."""

from __future__ import annotations

import math

import duckdb
import pytest

from scrubframe.plans import inspection_jobs as ij
from scrubframe.plans import redaction_jobs as rj
from scrubframe.plans import screening_jobs as sj
from scrubframe.sources.namespace import DATASET_TABLES, table_path

CASES = [
    (ij.duplicate_log_ids, ij.DUPLICATE_LOG_IDS_SQL),
    (ij.orphan_log_members, ij.ORPHAN_LOG_MEMBERS_SQL),
    (ij.count_table_rows, ij.TABLE_ROW_COUNTS_SQL),
    (ij.check_primary_keys, ij.PRIMARY_KEY_CHECK_SQL),
    (ij.check_member_foreign_keys, ij.MEMBER_FOREIGN_KEY_CHECK_SQL),
    (ij.resolve_key_spec_names, ij.RESOLVE_KEY_SPEC_NAMES_SQL),
    (sj.normalize_logged_statements, sj.NORMALIZED_STATEMENTS_SQL),
    (sj.screen_logged_statements, sj.SCREENED_STATEMENTS_SQL),
    (sj.statements_by_user_and_reason, sj.STATEMENTS_BY_USER_AND_REASON_SQL),
    (sj.forbidden_word_usage, sj.FORBIDDEN_WORD_USAGE_SQL),
    (rj.mask_service_account_secrets, rj.MASKED_SERVICE_ACCOUNTS_SQL),
    (rj.mask_service_account_secrets_except_counts, rj.MASKED_SERVICE_ACCOUNTS_EXCEPT_COUNTS_SQL),
]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in DATASET_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(folder, t)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=repr)


@pytest.mark.parametrize("folder_name", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_reference_sql(spark, request, folder_name, job, sql):
    folder = request.getfixturevalue(folder_name)
    df = job(spark, folder)
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)
    cols, want = _duck(folder, sql)
    assert df.columns == cols
    assert got == want
