"""Lexical read-only screening of SQL text, as column expressions.

The screen works on the text alone, with no parser: comments are stripped
(block comments first, then line comments, quoting ignored), whitespace is
collapsed, the text is split on semicolons, and the single remaining statement
must start with a read-only keyword and hold none of the words that write,
change schema or rights, run maintenance or procedures, or touch the session
or transaction. Literals and identifiers are not exempt, so the screen errs on
the side of refusing.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Statement keywords a read-only statement may start with.
ALLOWED_LEADS: tuple[str, ...] = ("SELECT", "WITH", "EXPLAIN", "SHOW", "TABLE", "VALUES")

# Words that refuse a statement wherever they appear as a whole word.
FORBIDDEN_KEYWORDS: tuple[str, ...] = (
    # data
    "INSERT", "UPDATE", "DELETE", "MERGE", "REPLACE", "TRUNCATE", "COPY",
    # schema and rights
    "CREATE", "ALTER", "DROP", "RENAME", "COMMENT", "GRANT", "REVOKE",
    # maintenance
    "ANALYZE", "VACUUM", "REINDEX", "CLUSTER", "REFRESH",
    # procedures
    "DO", "CALL", "PREPARE", "EXECUTE", "DEALLOCATE",
    # session
    "SET", "RESET", "DISCARD", "LOCK", "LISTEN", "UNLISTEN", "NOTIFY",
    # transactions
    "BEGIN", "START", "COMMIT", "ROLLBACK", "SAVEPOINT", "RELEASE",
)

BLOCK_COMMENT = r"(?s)/\*.*?\*/"
LINE_COMMENT = r"--[^\n]*"
WHITESPACE_RUN = r"[\p{IsWhite_Space}\x{1c}-\x{1f}]+"
# A run of ASCII capitals between Unicode word boundaries.
UPPER_WORD = r"(?<![\p{L}\p{N}_])[A-Z]+(?![\p{L}\p{N}_])"

REASONS: tuple[str, ...] = ("empty", "multiple_statements", "bad_lead", "forbidden_keyword", "ok")


def normalize_sql(sql: Column) -> Column:
    """Strip comments, collapse whitespace runs to one space and trim the ends."""
    out = F.regexp_replace(sql, BLOCK_COMMENT, " ")
    out = F.regexp_replace(out, LINE_COMMENT, " ")
    out = F.regexp_replace(out, WHITESPACE_RUN, " ")
    return F.trim(out)


def statement_pieces(normalized: Column) -> Column:
    """Non-blank pieces between semicolons, each trimmed."""
    pieces = F.transform(F.split(normalized, ";", -1), lambda p: F.trim(p))
    return F.filter(pieces, lambda p: p != F.lit(""))


def lead_word(piece: Column) -> Column:
    """The first space-delimited word of a normalized piece, upper-cased."""
    return F.upper(F.substring_index(piece, " ", 1))


def forbidden_hits(piece: Column) -> Column:
    """Distinct forbidden words in the upper-cased piece, sorted."""
    words = F.regexp_extract_all(F.upper(piece), F.lit(UPPER_WORD), 0)
    forbidden = F.array(*[F.lit(w) for w in FORBIDDEN_KEYWORDS])
    return F.array_sort(F.array_intersect(words, forbidden))


def verdict_from_pieces(sql: Column, pieces: Column) -> Column:
    """The verdict struct from the original text and its non-blank pieces."""
    n = F.coalesce(F.size(pieces), F.lit(0))
    single = F.when(n == 1, F.element_at(pieces, 1))
    lead = lead_word(single)
    hits = forbidden_hits(single)
    leads = F.array(*[F.lit(w) for w in ALLOWED_LEADS])
    reason = (
        F.when(sql.isNull() | (n == 0), F.lit("empty"))
        .when(n > 1, F.lit("multiple_statements"))
        .when(~F.array_contains(leads, lead), F.lit("bad_lead"))
        .when(F.size(hits) > 0, F.lit("forbidden_keyword"))
        .otherwise(F.lit("ok"))
    )
    return F.struct(
        (reason == F.lit("ok")).alias("allowed"),
        reason.alias("reason"),
        lead.alias("lead_keyword"),
        hits.alias("forbidden_keywords"),
    )


def screen_sql(sql: Column) -> Column:
    """A verdict struct: ``allowed, reason, lead_keyword, forbidden_keywords``.

    The reason is the first failing check: ``empty`` (NULL, or nothing but
    comments, blanks and semicolons), ``multiple_statements``, ``bad_lead``,
    ``forbidden_keyword``; otherwise ``ok``. The lead word and the hits are
    given when exactly one statement is present, and NULL otherwise.

    As a single expression this repeats the normalization for each part of
    the verdict; over a table, prefer the staged ``screen_statements``
    operator, which normalizes each statement once.
    """
    return verdict_from_pieces(sql, statement_pieces(normalize_sql(sql)))
