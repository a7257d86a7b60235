"""Statement-log screening and capped queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.operators.redact import scrub_text_columns
from scrubframe.operators import screening
from scrubframe.operators.query import SelectResult, register_redacted_views, safe_select
from scrubframe.sources.namespace import read_table
from scrubframe.sources.storage import output_dir

VERDICT_COLUMNS = ("stmt_id", "allowed", "reason", "lead_keyword", "forbidden_keywords")


def normalize_logged_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged statements with comments stripped and whitespace collapsed."""
    log = read_table(spark, data_dir, "query_log")
    return screening.normalize_statements(log).select("stmt_id", "normalized")


def screen_logged_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """A read-only verdict for every logged statement."""
    log = read_table(spark, data_dir, "query_log")
    return screening.screen_statements(log).select(*VERDICT_COLUMNS)


def screen_and_quarantine(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write one verdict per statement and quarantine refused ones with their text redacted.

    Both outputs are replaced on a rerun. Returns the written verdict table.
    """
    base = output_dir(spark, "screen_query_log", target)
    log = read_table(spark, data_dir, "query_log")
    verdicts = screening.screen_statements(log)
    verdicts.select(*VERDICT_COLUMNS, "ts", "user_name").write.mode("overwrite").parquet(f"{base}/verdicts")
    # Screening again is three regular expressions per statement; joining the
    # refused ids back to the log would shuffle the text of every statement.
    refused = verdicts.where(F.col("reason") != "ok").select("stmt_id", "reason", "sql_text")
    scrub_text_columns(refused, ["sql_text"]).write.mode("overwrite").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/verdicts")


def statements_by_user_and_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged statements per database user and verdict reason."""
    log = read_table(spark, data_dir, "query_log")
    return screening.blocked_statement_summary(screening.screen_statements(log))


def forbidden_word_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each forbidden word appears in logged statements, and for how many users."""
    log = read_table(spark, data_dir, "query_log")
    return screening.forbidden_keyword_counts(screening.screen_statements(log))


MEMBERS_QUERY = "SELECT member_id, full_name, email, notes FROM members ORDER BY member_id"
REDACTED_JOIN_QUERY = (
    "SELECT a.account_id, m.email, a.db_password AS p FROM members m "
    "JOIN service_accounts a ON a.member_id = m.member_id ORDER BY a.account_id"
)


def run_safe_select(
    spark: SparkSession, data_dir: str, sql: str = MEMBERS_QUERY, cap: int = 100
) -> SelectResult:
    """Screen and run ``sql`` over the raw tables, capped and redacted, in a session of its own."""
    spark = spark.newSession()
    read_table(spark, data_dir, "members").createOrReplaceTempView("members")
    return safe_select(spark, sql, cap, redact=True)


def safe_select_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first hundred members by id, redacted, through the screened query path."""
    result = run_safe_select(spark, data_dir)
    if result.rows is None:
        raise ValueError(f"statement refused: {result.reason}")
    return result.rows


def run_safe_select_on_redacted_views(
    spark: SparkSession, data_dir: str, sql: str = REDACTED_JOIN_QUERY, cap: int = 100
) -> SelectResult:
    """Screen and run ``sql`` where members and accounts exist only as redacted views of a session of its own."""
    spark = spark.newSession()
    register_redacted_views(
        {
            "members": read_table(spark, data_dir, "members"),
            "service_accounts": read_table(spark, data_dir, "service_accounts"),
        }
    )
    return safe_select(spark, sql, cap, redact=False)


def safe_select_redacted_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """A capped join over redacted views, so aliases cannot expose masked values."""
    result = run_safe_select_on_redacted_views(spark, data_dir)
    if result.rows is None:
        raise ValueError(f"statement refused: {result.reason}")
    return result.rows


# ---------------------------------------------------------------- reference SQL (DuckDB)

# Python-style whitespace: White_Space plus the ASCII information separators.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\pZ]+"

NORMALIZED_STATEMENTS_SQL = f"""
SELECT stmt_id,
       trim(regexp_replace(
              regexp_replace(regexp_replace(sql_text, '/\\*.*?\\*/', ' ', 'gs'), '--[^\\n]*', ' ', 'g'),
              '{_WS}', ' ', 'g')) AS normalized
FROM query_log
"""

SCREENED_STATEMENTS_SQL = f"""
WITH norm AS ({NORMALIZED_STATEMENTS_SQL}),
pieces AS (
  SELECT n.stmt_id, q.sql_text IS NULL AS is_null,
         list_filter(list_transform(string_split(coalesce(n.normalized, ''), ';'), lambda p: trim(p)),
                     lambda p: p <> '') AS pieces
  FROM norm n JOIN query_log q USING (stmt_id)
),
single AS (
  SELECT *, CASE WHEN len(pieces) = 1 THEN pieces[1] END AS piece FROM pieces
),
judged AS (
  SELECT *,
         upper(split_part(piece, ' ', 1)) AS lead,
         list_sort(list_distinct(list_filter(
           string_split_regex(upper(piece), '[^\\pL\\pN_]+'),
           lambda t: list_contains(['INSERT', 'UPDATE', 'DELETE', 'MERGE', 'REPLACE', 'TRUNCATE', 'COPY',
                               'CREATE', 'ALTER', 'DROP', 'RENAME', 'COMMENT', 'GRANT', 'REVOKE',
                               'ANALYZE', 'VACUUM', 'REINDEX', 'CLUSTER', 'REFRESH', 'DO', 'CALL',
                               'PREPARE', 'EXECUTE', 'DEALLOCATE', 'SET', 'RESET', 'DISCARD', 'LOCK',
                               'LISTEN', 'UNLISTEN', 'NOTIFY', 'BEGIN', 'START', 'COMMIT', 'ROLLBACK',
                               'SAVEPOINT', 'RELEASE'], t)))) AS hits
  FROM single
),
verdict AS (
  SELECT stmt_id,
         CASE WHEN is_null OR len(pieces) = 0 THEN 'empty'
              WHEN len(pieces) > 1 THEN 'multiple_statements'
              WHEN lead NOT IN ('SELECT', 'WITH', 'EXPLAIN', 'SHOW', 'TABLE', 'VALUES') THEN 'bad_lead'
              WHEN len(hits) > 0 THEN 'forbidden_keyword'
              ELSE 'ok' END AS reason,
         CASE WHEN piece IS NOT NULL THEN lead END AS lead_keyword,
         CASE WHEN piece IS NOT NULL THEN hits END AS forbidden_keywords
  FROM judged
)
SELECT stmt_id, reason = 'ok' AS allowed, reason, lead_keyword, forbidden_keywords FROM verdict
"""

STATEMENTS_BY_USER_AND_REASON_SQL = f"""
WITH v AS ({SCREENED_STATEMENTS_SQL})
SELECT q.user_name, v.reason, CAST(count(*) AS BIGINT) AS statements
FROM v JOIN query_log q USING (stmt_id)
GROUP BY q.user_name, v.reason
"""

FORBIDDEN_WORD_USAGE_SQL = f"""
WITH v AS ({SCREENED_STATEMENTS_SQL}),
hits AS (
  SELECT q.user_name, unnest(v.forbidden_keywords) AS keyword
  FROM v JOIN query_log q USING (stmt_id)
  WHERE v.forbidden_keywords IS NOT NULL
)
SELECT keyword, CAST(count(*) AS BIGINT) AS statements, CAST(count(DISTINCT user_name) AS BIGINT) AS users
FROM hits
GROUP BY keyword
"""
