"""Redaction of JSON text of unknown shape (webhook bodies, event payloads).

Expressions cannot recurse to a depth that differs per row, so a small
Arrow-batched helper reads each document on the executors and splits it into
the string leaves that need the text rules and the JSON text around them.
Members whose key holds a secret word and whose value is a non-empty string,
a number or a boolean are masked by the helper directly. The leaves then go
through the same JVM rule chain as every other column, are quoted back as JSON
strings and are stitched into the text around them. The helper keeps open
containers on a stack of its own, so depth has no limit, and carries escaped
lone surrogates through the rules. Only text that is not JSON gets the text rules as a whole.

Numbers are re-emitted exactly as written and duplicate keys are kept, so
every value that needs no change survives unchanged.
"""

from __future__ import annotations

import json
import re
import sys
from json.decoder import scanstring

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from scrubframe.functions.rules import SECRET_WORDS, sentinel
from scrubframe.functions.text import redact_text, redact_value

# The helper below runs in Python workers; shipping this module by value means
# executors need only the standard library and pyarrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MASKED = json.dumps(sentinel("secret"))
_SECRET_KEY = re.compile(SECRET_WORDS, re.IGNORECASE)

#: Characters of documents that are split at a time.
BLOCK = 1 << 20

SPLIT_TYPE = StructType(
    [
        StructField("valid", BooleanType()),
        StructField("parts", ArrayType(StringType())),
        StructField("leaves", ArrayType(StringType())),
    ]
)


_BLANK = re.compile(r"[ \t\n\r]*")
_SCALAR = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null")
_LONE = re.compile("[\ud800-\udfff\ufdd0-\ufdef]")
_ESCAPE = "\ufde0"
_HEX = "".join(map(chr, range(0xFDD0, 0xFDE0)))


def _carried(text: str) -> str:
    """A string with lone surrogates, which no text can hold, written as noncharacters.

    Each becomes an escape mark and four stand-ins for hexadecimal digits.
    The stand-ins themselves are written the same way.
    """
    return _LONE.sub(lambda m: _ESCAPE + "".join(_HEX[int(d, 16)] for d in f"{ord(m[0]):04x}"), text)


class JsonScanner:
    """Reads one JSON document from left to right, at any depth, and sets its string leaves aside.

    ``closers`` holds the bracket that ends each open container; ``secret``
    tells whether the value to come belongs to a secret-named member.
    """

    def __init__(self, text: str):
        self.text, self.at = text, 0
        self.parts: list[str] = []
        self.leaves: list[str] = []
        self.buffer: list[str] = []
        self.closers: list[str] = []

    def token(self) -> str:
        """The next character that is not blank, or an empty string."""
        self.at = _BLANK.match(self.text, self.at).end()
        return self.text[self.at : self.at + 1]

    def take(self, expected: str) -> str:
        """Step over one of the expected characters and write it."""
        found = self.token()
        if not found or found not in expected:
            raise ValueError(f"expected one of {expected!r} at {self.at}")
        self.at += 1
        self.buffer.append(found)
        return found

    def string(self) -> str:
        if self.token() != '"':
            raise ValueError(f"expected a string at {self.at}")
        value, self.at = scanstring(self.text, self.at + 1, True)
        return value

    def key(self) -> bool:
        """Write a member's key and colon; tell whether its name is secret."""
        name = self.string()
        self.buffer.append(json.dumps(name))
        self.take(":")
        return _SECRET_KEY.search(name) is not None

    def value(self, secret: bool) -> bool:
        """Write one scalar, or open a container and return True."""
        first = self.token()
        if first and first in "{[":
            self.at += 1
            self.buffer.append(first)
            self.closers.append("}" if first == "{" else "]")
            return True
        if first == '"':
            text = self.string()
            if secret and text:
                self.buffer.append(_MASKED)
            elif text:
                self.parts.append("".join(self.buffer))
                self.buffer = []
                self.leaves.append(_carried(text))
            else:
                self.buffer.append('""')
            return False
        scalar = _SCALAR.match(self.text, self.at)
        if not scalar:
            raise ValueError(f"expected a value at {self.at}")
        self.at = scalar.end()
        self.buffer.append(_MASKED if secret and scalar[0] != "null" else scalar[0])
        return False

    def document(self) -> None:
        """One value and nothing after it."""
        opened = self.value(False)
        while self.closers:
            closer = self.closers[-1]
            if opened and self.token() == closer or not opened and self.take("," + closer) == closer:
                if opened:
                    self.take(closer)
                self.closers.pop()
                opened = False
                continue
            opened = self.value(self.key() if closer == "}" else False)
        if self.token():
            raise ValueError(f"unexpected text at {self.at}")
        self.parts.append("".join(self.buffer))


def split_document(text: str | None) -> tuple[bool, list[str] | None, list[str] | None]:
    """Split one document into text parts and string leaves (valid JSON only).

    ``parts`` has one more entry than ``leaves``; joining them alternately,
    with each leaf quoted as a JSON string, gives the document back.
    """
    if text is None:
        return False, None, None
    scanner = JsonScanner(text)
    try:
        scanner.document()
    except ValueError:
        return False, None, None
    return True, scanner.parts, scanner.leaves


def _as_arrow(documents: list[tuple]) -> pa.Array:
    """Split documents as an Arrow array of ``SPLIT_TYPE``."""
    texts = pa.list_(pa.string())
    columns = zip(*documents, strict=True) if documents else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.bool_(), texts, texts), strict=True)], SPLIT_TYPE.names)


@arrow_udf(SPLIT_TYPE)
def _split_documents(texts: pa.Array) -> pa.Array:
    """Split a batch; only about ``BLOCK`` characters of it are held as Python strings at a time."""
    done, block, size = [], [], 0
    for text in texts:
        text = text.as_py()
        block.append(split_document(text))
        size += len(text or "")
        if size >= BLOCK:
            done.append(_as_arrow(block))
            block, size = [], 0
    return pa.concat_arrays([*done, _as_arrow(block)])


@arrow_udf(BooleanType())
def _are_documents(texts: pa.Array) -> pa.Array:
    return pa.array([split_document(text.as_py())[0] for text in texts], pa.bool_())


def json_string(text: Column) -> Column:
    """``text`` written as a JSON string literal, quotes included."""
    wrapped = F.to_json(F.array(text))
    quoted = F.substring(wrapped, F.lit(2), F.length(wrapped) - F.lit(2))
    escaped = F.translate(F.replace(quoted, F.lit(_ESCAPE), F.lit("\\u")), _HEX, "0123456789abcdef")
    return F.when(quoted.contains(_ESCAPE), escaped).otherwise(quoted)


def is_json(body: Column) -> Column:
    """Whether a text is one JSON value and nothing else; False for NULL."""
    return _are_documents(body)


def json_strings(body: Column) -> Column:
    """The decoded string values of a JSON text, without those under secret names; a text that is no JSON as a whole."""
    split = _split_documents(body)
    return F.when(split["valid"], split["leaves"]).otherwise(F.array(body))


def redact_variant(value: Column, labels: tuple[str, ...] | None = None) -> Column:
    """Redact a Variant column at any depth, as :func:`redact_json` does for JSON text."""
    return F.parse_json(redact_json(F.to_json(value), labels))


def redact_json(body: Column, labels: tuple[str, ...] | None = None) -> Column:
    """Redact a JSON text column at any depth; invalid JSON gets the text rules whole."""
    split = _split_documents(body)
    quoted = F.transform(split["leaves"], lambda leaf: json_string(redact_value(leaf, labels)))
    stitched = F.array_join(
        F.zip_with(
            split["parts"],
            F.concat(quoted, F.array(F.lit(""))),
            lambda part, leaf: F.concat(part, leaf),
        ),
        "",
    )
    return (
        F.when(body.isNull(), F.lit(None).cast("string"))
        .when(split["valid"], stitched)
        .otherwise(redact_text(body, labels))
    )
