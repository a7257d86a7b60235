"""Decoding the character references of HTML text."""

from __future__ import annotations

import html
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Shipped to Python workers by value, so executors do not need this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_REFERENCE = re.compile(r"&(?:#[xX]([0-9a-fA-F]+);?|#([0-9]+);?|[A-Za-z][A-Za-z0-9]*;?)")


def _character(code: int) -> str:
    """The character of a numeric reference; 0x80 to 0x9F mean Windows-1252, as browsers read them."""
    if code == 0 or code > 0x10FFFF or 0xD800 <= code < 0xE000:
        return "�"
    if 0x80 <= code < 0xA0:
        return bytes([code]).decode("cp1252", "ignore") or chr(code)
    return chr(code)


def _decoded(match: re.Match) -> str:
    digits, base = (match[1], 16) if match[1] else (match[2], 10)
    if not digits:
        return html.unescape(match[0])
    digits = digits.lstrip("0")
    return _character(int(digits or "0", base) if len(digits) < 8 else sys.maxunicode + 1)


def decode(text: str) -> str:
    """``text`` with every named or numeric character reference decoded once."""
    return _REFERENCE.sub(_decoded, text) if "&" in text else text


@pandas_udf(StringType())
def decode_references(texts: pd.Series) -> pd.Series:
    """A text column with its character references decoded once; NULL stays NULL."""
    return texts.map(decode, na_action="ignore")
