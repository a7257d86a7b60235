"""The fields of JSON documents of unknown shape, described like the columns of a table.

Every value has a path, written as a JSON Pointer without array positions. Each
batch of documents is reduced to one row for each path before anything is shuffled.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubframe.functions.text import PLACEHOLDER_PATTERN
from scrubframe.operators.json_docs import JsonScanner, redact_json

# Workers need only the standard library and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KINDS = {"{": "object", "[": "array", '"': "string", "t": "boolean", "f": "boolean", "n": "null"}
_FIELDS = "path string, types array<string>, payloads long, labels array<string>"


class _FieldScanner(JsonScanner):
    """Notes the path, type and text of every value. ``paths`` holds the path of each open container."""

    def __init__(self, text: str):
        super().__init__(text)
        self.name = ""
        self.paths: list[str] = []
        self.found: list[tuple[str, str, str]] = []

    def key(self) -> bool:
        self.name = "/" + self.string().replace("~", "~0").replace("/", "~1")
        self.take(":")
        return False

    def value(self, secret: bool) -> bool:
        depth = len(self.closers)
        path = self.paths[depth - 1] if depth else ""
        if depth and self.closers[-1] == "}":
            path += self.name
        kind = _KINDS.get(self.token(), "number")
        opened = super().value(False)
        if opened:
            self.paths[depth:] = [path]
        self.found.append((path, kind, self.leaves.pop() if self.leaves else ""))
        return opened


def document_fields(text: str | None) -> list[tuple[str, str, str]]:
    """``(path, type, text)`` of every value in a JSON document; nothing for other text. Only strings have a text."""
    scanner = _FieldScanner(text or "")
    try:
        scanner.document()
    except ValueError:
        return []
    return scanner.found


def json_field_catalog(documents: DataFrame, body: Column) -> DataFrame:
    """``path, types, payloads, labels`` for every path that occurs in JSON texts.

    ``types`` are those of the stored values, ``payloads`` the documents that have the
    path, and ``labels`` the kinds of sensitive values in its strings. NULL and
    text that is no JSON are left out. A name that an object repeats counts with all its values.
    """
    label = re.compile(PLACEHOLDER_PATTERN)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields: dict[str, tuple[set, set, list]] = {}
            for stored, redacted in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = document_fields(stored)
                for path in {f[0] for f in found}:
                    fields.setdefault(path, (set(), set(), [0]))[2][0] += 1
                for path, kind, _ in found:
                    fields[path][0].add(kind)
                for path, _, text in document_fields(redacted) if found else ():
                    fields[path][1].update(label.findall(text))
            # A name may hold half a surrogate pair, which no text can; it is written as its escape.
            rows = [
                {"path": p.encode("utf-8", "backslashreplace").decode(), "types": sorted(t), "payloads": n[0], "labels": sorted(found)}
                for p, (t, found, n) in fields.items()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    texts = pa.list_(pa.string())
    schema = pa.schema([("path", pa.string()), ("types", texts), ("payloads", pa.int64()), ("labels", texts)])
    fields = documents.select(body.alias("stored"), redact_json(body).alias("redacted")).mapInArrow(run, _FIELDS)

    def merged(name: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(name)))).alias(name)

    return fields.groupBy("path").agg(merged("types"), F.sum("payloads").alias("payloads"), merged("labels"))
