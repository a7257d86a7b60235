"""Secrets in text, confirmed by their structure.

Three kinds are plain patterns: ``assign`` (a value given to a name such as "password"),
``access`` (cloud access keys) and ``hex`` (long runs of hexadecimal digits).
Two more are only reported once their content has been decoded and parsed:

* ``key``: a private key in base64 or hexadecimal digits, on one line or wrapped. Its lengths must nest
  as key formats prescribe: RSA, DSA, elliptic-curve and general containers in DER,
  and the OpenSSH format. A text file with such a key may itself be encoded.
* ``signed``: a web token whose header names an algorithm, whose claims are an object and whose signature has the
  right length for it.
"""

from __future__ import annotations

import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "key", "signed")
BASE_KINDS = KINDS[:3]
LEAST_VALUE = 12

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
#: Runs are taken whole, so a least length in the pattern finds the same as a test afterwards.
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

#: Where an encoded key can start: a DER sequence, the OpenSSH mark or a BEGIN line, in base64; one of the first two in hexadecimal digits.
_ENCODED = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=\\n))(?:(?=M[A-I]|b3BlbnNzaC1rZXkt|LS0tLS1CRUdJTi)[A-Za-z0-9+/_-]{40}|(30|6[Ff]70656[Ee]73)[0-9A-Fa-f]{70})")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(e[wy][A-Za-z0-9_-]{10,})\.([A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)")
#: Digits of one line; between lines stand breaks, which may be written as \n.
_LINES = {6: re.compile(r"(?:\s|\\[rn])*([A-Za-z0-9+/_-]+)"), 4: re.compile(r"(?:\s|\\[rn])*([0-9A-Fa-f]+)")}
_PEM = re.compile(rb"-----BEGIN [A-Z0-9 ]*PRIVATE KEY-----")
_PEM_END = re.compile(rb"-----END [A-Z0-9 ]*PRIVATE KEY-----")
_SSH_MARK = b"openssh-key-v1\0"

#: Bytes in the signature of each algorithm; those of RSA have the size of the key, 128 bytes or more.
SIGNATURE_BYTES = {"HS256": 32, "HS384": 48, "HS512": 64, "ES256": 64, "ES384": 96, "ES512": 132, "EdDSA": 64}
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30

Span = tuple[int, int, int]


class Encoded:
    """Bytes written in base64 (6 bits a digit) or hexadecimal digits (4), decoded as far as they are asked for."""

    def __init__(self, text: str, at: int, bits: int):
        self.text, self.at, self.bits = text, at, bits
        self.lines: list[tuple[int, str]] = []
        self.digits = 0
        self.data = b""

    def upto(self, size: int) -> bytes:
        """The first ``size`` bytes and perhaps more, or all if there are fewer."""
        while self.digits * self.bits < size * 8 and (line := _LINES[self.bits].match(self.text, self.at)):
            self.at = line.end()
            self.lines.append((line.start(1), line[1]))
            self.digits += len(line[1])
        if len(self.data) < min(size, self.digits * self.bits // 8):
            digits = "".join(line for _, line in self.lines)
            self.data = _base64(digits) if self.bits == 6 else bytes.fromhex(digits[: len(digits) // 2 * 2])
        return self.data

    def need(self, size: int) -> bytes:
        """At least ``size`` bytes from the start; a ValueError if there are fewer."""
        if len(self.upto(size)) < size:
            raise ValueError("the encoded text ends early")
        return self.data

    def end(self, size: int) -> int:
        """Where in the text the first ``size`` bytes end, padding included."""
        left = -(-size * 8 // self.bits)
        for start, line in self.lines:
            if left <= len(line):
                end = start + left
                return end + (re.compile("={0,2}").match(self.text, end).end() - end if self.bits == 6 else 0)
            left -= len(line)
        raise ValueError("not decoded so far")


def _base64(digits: str) -> bytes:
    """Bytes of base64 digits in either alphabet, without padding; a single digit too many is left out."""
    digits = digits.translate({45: 43, 95: 47})
    digits = digits[: len(digits) - (len(digits) % 4 == 1)]
    return binascii.a2b_base64(digits + "=" * (-len(digits) % 4))


def _element(data: bytes, at: int) -> tuple[int, int, int]:
    """Tag of the DER element at a place, and where its content starts and ends."""
    if at + 2 > len(data):
        raise ValueError("an element is cut off")
    size, start = data[at + 1], at + 2
    if size > 0x80:
        start += size & 0x7F
        size = int.from_bytes(data[at + 2 : start], "big")
    return data[at], start, start + size


def _elements(data: bytes, start: int, end: int) -> list[tuple[int, int, int]]:
    """The elements that fill a range exactly."""
    found = []
    while start < end:
        found.append(_element(data, start))
        start = found[-1][2]
    if start != end:
        raise ValueError("an element is longer than what holds it")
    return found


def _der_key(source: Encoded) -> int:
    """The size of a private key in DER; a ValueError if it is none."""
    _, start, end = _element(source.need(8), 0)
    data = source.need(end)
    parts = _elements(data, start, end)
    tags = [tag for tag, _, _ in parts]
    version = int.from_bytes(data[parts[0][1] : parts[0][2]], "big") if tags[0] == INTEGER else None
    plain = version == 0 and tags in ([INTEGER] * 6, [INTEGER] * 9)
    curve = version == 1 and tags[1:2] == [OCTETS] and len(tags) <= 4
    holder = tags[1:] if version in (0, 1) else tags
    held = holder[:2] == [SEQUENCE, OCTETS] and _element(data, parts[-len(holder)][1])[0] == OBJECT_ID
    if not (plain or curve or held):
        raise ValueError("no private key")
    return end


def _ssh_key(source: Encoded) -> int:
    """The size of a private key in the OpenSSH format: strings, each after its length."""
    at = len(_SSH_MARK)

    def number() -> int:
        nonlocal at
        at += 4
        return int.from_bytes(source.need(at)[at - 4 : at], "big")

    def string() -> None:
        nonlocal at
        size = number()
        at += size
        source.need(at)

    for _ in range(3):
        string()
    keys = number()
    if not 0 < keys < 100:
        raise ValueError("no number of keys")
    for _ in range(keys + 1):
        string()
    return at


def _key_size(source: Encoded) -> int:
    """The size of the private key that starts here, in any of the known forms; a ValueError if there is none."""
    data = source.need(30)
    if data.startswith(_SSH_MARK):
        return _ssh_key(source)
    if data[0] == SEQUENCE:
        return _der_key(source)
    if begin := _PEM.match(source.upto(64)):
        size = 64
        while not (end := _PEM_END.search(source.upto(size), begin.end())):
            if len(source.data) < size:
                raise ValueError("no END line")
            size *= 2
        _key_size(Encoded(source.data[begin.end() : end.start()].decode("ascii"), 0, 6))
        return end.end()
    raise ValueError("no known form")


def _keys(text: str) -> Iterator[Span]:
    """Private keys, each with its whole encoded content."""
    done = 0
    for m in _ENCODED.finditer(text):
        if m.start() < done:
            continue
        source = Encoded(text, m.start(), 4 if m[1] else 6)
        try:
            done = source.end(_key_size(source))
        except (ValueError, IndexError):
            continue
        yield m.start(), 3, done


def is_signed_token(header: str, claims: str, signature: str) -> bool:
    """Whether three base64 parts are a signed web token."""
    try:
        names, said = json.loads(_base64(header)), json.loads(_base64(claims))
        size = len(_base64(signature))
    except (ValueError, RecursionError):
        return False
    if not isinstance(names, dict) or not isinstance(said, dict) or not isinstance(names.get("alg"), str):
        return False
    algorithm = names["alg"]
    return size >= 128 if algorithm[:2] in ("RS", "PS") else size == SIGNATURE_BYTES.get(algorithm, size) and algorithm.lower() != "none"


def find_secrets(text: str) -> list[Span]:
    """``start, kind, end`` of all secrets in a text, by code points and in order; kinds by their place in KINDS."""
    spans = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= LEAST_VALUE]
    spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    spans += _keys(text)
    spans += [(m.start(), 4, m.end()) for m in _SIGNED.finditer(text) if is_signed_token(*m.groups())]
    return sorted(spans)


def secret_spans(documents: DataFrame) -> DataFrame:
    """``doc_id, spans`` for every row of ``doc_id, text``; repeated rows are each returned.

    ``spans`` is an array of ``kind, start, end`` in code points, end exclusive, ordered by start and kind.
    NULL counts as empty and has none.
    """
    item = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find_secrets(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(item))], ["doc_id", "spans"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans array<struct<kind:string,start:long,end:long>>")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every stored document."""
    found = secret_spans(spark.read.parquet(f"{data_dir}/documents.parquet"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
