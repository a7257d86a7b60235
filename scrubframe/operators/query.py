"""Capped, screened, redacted execution of a caller's SQL.

The statement is screened first with the same expressions that screen query
logs; a refused statement never reaches the SQL engine. An accepted one runs
without its comments, but with quoted text untouched, wrapped on lines of
its own as a subquery, where anything but a query is a syntax error. The cap
is applied to the DataFrame, so the statement's own ``LIMIT`` or a trailing
comment cannot lift it, and one extra row is fetched to tell whether rows were
cut. The at most ``cap + 1`` rows are redacted by column position, so repeated
column names from joins survive, before they leave the executors; no raw row is stored.

This screen prevents accidents; it is not a sandbox. For stronger protection,
expose tables only as redacted views (see :func:`register_redacted_views`).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.functions.statements import screen_sql
from scrubframe.operators.redact import redact_table
from scrubframe.operators.sampling import DEFAULT_ROW_CAP

# Leads the screen accepts that cannot run as a subquery.
NOT_WRAPPABLE = ("SHOW", "EXPLAIN")

# Quoted text, which may hold comment marks, or a comment.
_TOKEN = re.compile(
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`|(?P<comment>--[^\n]*|/\*.*?\*/)""", re.DOTALL
)
_BLANK_ENDS = " \t\n\r\f\v;"


@dataclass
class SelectResult:
    """Outcome of :func:`safe_select`: the rows, or the reason nothing ran."""

    reason: str
    rows: DataFrame | None
    row_count: int
    truncated: bool

    @property
    def allowed(self) -> bool:
        return self.reason == "ok"


def screen_one(spark: SparkSession, sql: str) -> dict:
    """The verdict for one statement, computed by the same expressions as for a log."""
    row = (
        spark.range(1)
        .select(screen_sql(F.lit(sql).cast("string")).alias("v"))
        .select("v.*")
        .first()
    )
    return row.asDict()


def runnable_text(sql: str) -> str:
    """The statement without comments, and without semicolons at either end; quoted text stays as it is."""
    text = _TOKEN.sub(lambda m: " " if m["comment"] else m[0], sql)
    return text.strip(_BLANK_ENDS)


def safe_select(
    spark: SparkSession,
    sql: str,
    cap: int = DEFAULT_ROW_CAP,
    redact: object = True,
) -> SelectResult:
    """Screen ``sql``; if it passes, run it and return at most ``cap`` redacted rows."""
    verdict = screen_one(spark, sql)
    if not verdict["allowed"]:
        return SelectResult(verdict["reason"], None, 0, False)
    if verdict["lead_keyword"] in NOT_WRAPPABLE:
        return SelectResult("unsupported_lead", None, 0, False)
    cap = int(cap)
    query = spark.sql(f"SELECT * FROM (\n{runnable_text(sql)}\n) AS capped_query")
    redacted = redact_table(query.limit(cap + 1), redact)
    found = [tuple(row) for row in redacted.collect()]
    rows = spark.createDataFrame(found[:cap], redacted.schema)
    return SelectResult("ok", rows, min(len(found), cap), len(found) > cap)


def register_redacted_views(tables: dict[str, DataFrame]) -> None:
    """Expose each table, in the session that read it, only as its fully redacted form."""
    for name, df in tables.items():
        redact_table(df, True).createOrReplaceTempView(name)
