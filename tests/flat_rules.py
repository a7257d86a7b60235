"""What the single-column text rules make of a text, for tests of everything built on them.

The rules themselves are tested with planted values in ``test_rules.py``. Tests of nested,
JSON, staged and streaming redaction compare with the plain chain on one column.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import Row, SparkSession

from scrubframe.functions.names import is_secret_name
from scrubframe.functions.text import redact_text

TABLES = ("members", "member_profiles", "app_logs", "query_log", "webhook_payloads", "documents", "pages", "conversations", "events")
_known: dict[tuple | None, dict[str, str]] = {}


def _strings(value) -> set[str]:
    """All strings in a value, at any depth and within JSON text."""
    found, todo = set(), [value]
    while todo:
        v = todo.pop()
        if isinstance(v, str):
            found.add(v)
            if v[:1] in ("{", "["):
                try:
                    todo.append(json.loads(v))
                except ValueError:
                    pass
        elif isinstance(v, dict):
            todo += v.values()
        elif isinstance(v, (list, tuple, Row)):
            todo += v
    return found


def _learn(texts: set[str], labels: tuple | None) -> None:
    spark = SparkSession.getActiveSession()
    texts = {t for t in texts if t.isprintable() or t.encode(errors="ignore").decode() == t}
    df = spark.createDataFrame([(t,) for t in texts], "t string").repartition(8)
    _known.setdefault(labels, {}).update((r.t, r.r) for r in df.select("t", redact_text("t", labels).alias("r")).collect())


def redacted(text: str | None, labels: set[str] | None = None) -> str | None:
    """The text after the rules; all texts of the test tables are looked up in one job."""
    key = tuple(sorted(labels)) if labels else None
    if text is None:
        return None
    if key not in _known:
        spark, root = SparkSession.getActiveSession(), os.environ["TEST_DATA_DIR"]
        rows = [spark.read.parquet(f"{root}/{d}/{t}.parquet").collect() for d in ("sf0.01", "odd") for t in TABLES]
        _learn(_strings(rows), key)
    if text not in _known[key]:
        _learn({text}, key)
    return _known[key][text]


def redacted_json(body: str | None):
    """Expected redaction of a JSON document, parsed; text that is not JSON gets the rules whole."""
    if body is None:
        return None
    try:
        value = json.loads(body, parse_constant=float.fromhex)
    except ValueError:
        return redacted(body)

    def walk(v, secret=False):
        if isinstance(v, dict):
            return {k: walk(x, is_secret_name(k)) for k, x in v.items()}
        if isinstance(v, list):
            return [walk(x) for x in v]
        if secret and v is not None and v != "":
            return "[REDACTED:secret]"
        return redacted(v) if isinstance(v, str) else v

    return walk(value)
