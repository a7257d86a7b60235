"""Document fingerprints from Lempel-Ziv phrases.

A text is parsed into phrases, each the shortest run of bytes that has not
been a phrase before (LZ78). Texts that compress well together share many
phrases. The set of phrase hashes is summed up by its minimum in each of 64
parts of the hash range, and the share of equal minima estimates how alike
two phrase sets are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrubframe.llm.words import hash_slices

PARTS = 64
DIGITS = 4
EMPTY = "f" * DIGITS
#: The hash within a part has 58 bits.
LARGEST = np.uint64((1 << 58) - 1)


def phrase_ends(data: bytes) -> list[int]:
    """Where each new phrase of the parse ends; each starts where the one before ended.

    A last phrase that is already known adds nothing to the set and is left out.
    """
    known: dict[int, int] = {}
    next_of = known.get
    ends, node, size = [], 0, 0
    for at, byte in enumerate(data, 1):
        step = next_of(node | byte)
        if step is None:
            size += 256
            known[node | byte] = size
            ends.append(at)
            node = 0
        else:
            node = step
    return ends


def fingerprint(data: bytes) -> str:
    """64 minima of the phrase hashes, each as four hexadecimal digits; ``ffff`` where a part is empty.

    The more phrases a text has, the smaller its minima. So each is kept as a floating-point number of 16
    bits, five of them for its size, and unrelated texts of any length seldom agree by chance.
    """
    if not data:
        return EMPTY * PARTS
    least = np.full(PARTS, LARGEST, np.uint64)
    ends = np.array(phrase_ends(data))
    hashes = hash_slices(np.frombuffer(data, np.uint8), np.concatenate(([0], ends[:-1])), ends)
    np.minimum.at(least, (hashes >> np.uint64(58)).astype(np.int64), hashes & LARGEST)
    fraction, size = np.frexp((least + np.uint64(1)).astype(np.float64) / float(1 << 58))
    kept = np.clip(-size, 0, 30) << 11 | ((fraction - 0.5) * 4096).astype(np.int64)
    return np.where(least == LARGEST, 0xFFFF, kept).astype(">u2").tobytes().hex()


def fingerprints(rows: DataFrame, **columns: str) -> DataFrame:
    """``rows`` with fingerprints in place of texts: each keyword names a new column and its text column.

    All other columns are kept. NULL counts as empty, and equal texts have equal fingerprints.
    """
    texts = list(dict.fromkeys(columns.values()))
    kept = [f for f in rows.schema if f.name not in texts]
    if clash := {f.name for f in kept} & columns.keys():
        raise ValueError(f"columns exist already: {sorted(clash)}")
    schema = T.StructType([*kept, *(T.StructField(name, T.StringType()) for name in columns)])
    order = [*(f.name for f in kept), *texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {
                text: pa.array([fingerprint((t.as_py() or "").encode()) for t in batch.column(len(kept) + i)], pa.string())
                for i, text in enumerate(texts)
            }
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *(found[t] for t in columns.values())], schema.names)

    return rows.select(*(F.col(f"`{c}`") for c in order)).mapInArrow(run, schema)


def likeness(left: str, right: str) -> Column:
    """How alike two fingerprint columns are, from 0 to 1; fingerprints of empty texts are alike."""
    def digits(name: str) -> Column:
        return F.regexp_extract_all(F.col(name), F.lit(f"([0-9a-f]{{{DIGITS}}})"))

    pairs = F.arrays_zip(digits(left).alias("a"), digits(right).alias("b"))
    used = F.size(F.filter(pairs, lambda p: (p["a"] != EMPTY) | (p["b"] != EMPTY)))
    equal = F.size(F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != EMPTY)))
    return F.when(used == 0, 1.0).otherwise(equal / used)
