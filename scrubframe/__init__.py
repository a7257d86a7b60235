"""scrubframe: inspect tables and make them safe to share, on Spark.

The library scrubs personal data and secrets from flat, nested and JSON
columns (batch or streaming), describes tables and verifies their declared
keys, draws exact-size samples, runs capped read-only queries, and screens
logs of SQL statements. Every operator is a plain function over DataFrames or
Columns, so it composes with the rest of a Spark job.
"""

from scrubframe.functions.rules import LABELS, RULES, sentinel
from scrubframe.functions.statements import normalize_sql, screen_sql
from scrubframe.functions.text import apply_rule, redact_text, redact_value
from scrubframe.operators.json_docs import redact_json
from scrubframe.operators.redact import (
    mask_secret_columns,
    redact_nested,
    redact_table,
    scrub_text_columns,
)

__all__ = [
    "LABELS",
    "RULES",
    "apply_rule",
    "mask_secret_columns",
    "normalize_sql",
    "redact_json",
    "redact_nested",
    "redact_table",
    "redact_text",
    "redact_value",
    "screen_sql",
    "scrub_text_columns",
    "sentinel",
]
