"""Personal data in text, found from anchors.

One Aho-Corasick pass over a text stops at the characters and cues that
personal data cannot be without: at-signs, digits, URL schemes, and words such
as "password" or "iban". From each anchor a small parser expands to the boundaries
of the value and validates it. Text without anchors is never parsed.

Kinds, in the order in which spans that start together are listed:

* ``email``, ``ip``, ``card`` (14 to 19 digits with a valid Luhn sum), ``phone``
  (a leading plus and 10 to 15 digits);
* ``login``: the name and password in a URL such as ``ftp://name:word@host``;
* ``iban``: a bank account number with valid check digits, after the cue;
* ``secret``: the value given to a name that contains a cue for credentials.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "login", "iban", "secret")
BASE_KINDS = KINDS[:4]

SECRET_CUES = ("password", "passwd", "secret", "token", "api_key", "apikey")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NUMBERS = re.compile(r"[0-9][0-9 .()+-]*")
#: Starts only where digits start and gives none back, so long numbers are read once.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_LOGIN = re.compile(r"[^\s/@:]+:[^\s/@]+(?=@)")
_IBAN = re.compile(r"[\s:.#]{0,3}([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30})\b")
_VALUE = re.compile(r"""[A-Za-z0-9_-]{0,40}["']?\s{0,3}[:=]\s{0,3}["']?([^\s"',;]{6,})""")

#: Countries by the length of their account numbers.
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN_SIZES = {country: size for size, countries in _IBAN_COUNTRIES.items() for country in countries.split()}

Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) << (place & 1)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def _valid_iban(value: str) -> bool:
    value = value.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def _iban_length(value: str) -> int:
    """How much of a value is an account number, or 0; the words after a number look like more of it.

    The end that its country prescribes is tried first, then all ends of words from the last.
    """
    ends = [(end, end - value.count(" ", 0, end)) for end in (len(value), *(i for i, c in enumerate(value) if c == " "))]
    ends.sort(key=lambda e: (e[1] != IBAN_SIZES.get(value[:2].upper()), -e[0]))
    return next((end for end, size in ends if size >= 15 and _valid_iban(value[:end])), 0)


@cache
def _anchors() -> ahocorasick.Automaton:
    """Anchors and what each calls for; letters in lower and upper case, and capitalised."""
    found = ahocorasick.Automaton()
    for word, kind in [("@", "at"), ("://", "scheme"), *((d, "number") for d in "0123456789"), ("iban", "iban"), *((c, "secret") for c in SECRET_CUES)]:
        for form in {word, word.upper(), word.capitalize()}:
            found.add_word(form, kind)
    found.make_automaton()
    return found


def _numbers(text: str, start: int, end: int) -> Iterator[Span]:
    """Addresses, cards and phones within one run of digits and their separators."""
    for m in _IP.finditer(text, start, end):
        if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split(".")):
            yield m.start(), 1, m.end()
    for m in _CARD.finditer(text, start, end):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and luhn(digits):
            yield m.start(), 2, m.end()
    for m in _PHONE.finditer(text, start, end):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            yield m.start(), 3, m.end()


def find_spans(text: str) -> list[Span]:
    """``start, kind, end`` of all personal data in a text, by code points and in order; kinds by their place in KINDS."""
    spans: list[Span] = []
    email_end = at_end = number_end = secret_end = 0
    for last, kind in _anchors().iter(text):
        if kind == "number":
            if last < number_end:
                continue
            start = last - (last > 0 and text[last - 1] == "+")
            number_end = _NUMBERS.match(text, last).end()
            if number_end - start >= 7:
                spans += _numbers(text, start, number_end)
        elif kind == "at":
            start, at_end = last, max(at_end, email_end)
            while start > at_end and text[start - 1] in _LOCAL:
                start -= 1
            at_end = last + 1
            if start < last and (domain := _DOMAIN.match(text, last + 1)):
                email_end = domain.end()
                spans.append((start, 0, email_end))
        elif kind == "scheme":
            if m := _LOGIN.match(text, last + 1):
                spans.append((m.start(), 4, m.end()))
        elif kind == "iban":
            if (m := _IBAN.match(text, last + 1)) and (length := _iban_length(m[1])):
                spans.append((m.start(1), 5, m.start(1) + length))
        elif last >= secret_end and (m := _VALUE.match(text, last + 1)):
            secret_end = m.end()
            spans.append((m.start(1), 6, secret_end))
    return sorted(set(spans))


def personal_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``doc_id, text``.

    ``spans`` is an array of ``kind, start, end`` in code points, end
    exclusive, ordered by start and kind. NULL counts as empty and has none.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_spans(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(item))], ["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>")


def masked(text: str | None) -> str | None:
    """A text with all personal data replaced by its kind, such as ``[EMAIL]``; the widest of overlapping spans counts."""
    if not text:
        return text
    parts, at = [], 0
    for start, kind, end in sorted(find_spans(text), key=lambda s: (s[0], -s[2])):
        if start >= at:
            parts += text[at:start], f"[{KINDS[kind].upper()}]"
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_personal_data(rows: DataFrame, column: str = "text") -> DataFrame:
    """``rows`` with personal data replaced in one text column; all other columns stay as they are."""
    place = rows.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = pa.array([masked(t.as_py()) for t in batch.column(place)], batch.schema.field(place).type)
            yield batch.set_column(place, batch.schema.field(place), clean)

    return rows.mapInArrow(run, rows.schema)


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every stored document."""
    found = personal_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
