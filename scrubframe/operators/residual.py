"""Known personal values and secrets that still stand in redacted tables.

A value counts where no letter or digit touches it. There it is made of whole words and
the marks between them, so it can be found by an equality join instead of a search for
every value in every text: each text yields its runs of as many words, with as many marks
around them, as known values have. Runs and values meet by 128 bits of hash,
so neither is shuffled in clear. A Bloom filter of the values drops nearly all other runs where
they are found, so what is shuffled follows the leaks and not the texts.

A text has about ten times as many runs as words. Their hashes come from running sums
over whole Arrow batches, at a few array operations for each number of words; as Spark
expressions, every run would be built as a string first.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import cache, reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrubframe.functions.text import PLACEHOLDER_PATTERN
from scrubframe.operators.credentials import strings_within

# The helpers below run in Python workers, which then need only numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Shorter values are left out: they would be found everywhere.
LEAST_LENGTH = 6
#: Up to this many known values go whole to every task (under 100 MB), so that no run of words is shuffled.
MOST_SENT_VALUES = 1_000_000
#: Bits of the Bloom filter for each known value, and the most that it has in all (64 MB).
FILTER_BITS = 16
MOST_FILTER_BITS = 1 << 29
#: Characters searched at a time.
BLOCK = 1 << 18
# A noncharacter for placeholders and the ends of a text; no value holds it.
_EDGE = "\uffff"
# Odd factors of the two hashes; powers of numbers that leave 5 when divided by 8 repeat latest.
_FACTORS = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD95)


def _folded(text: Column) -> Column:
    """``text`` without regard to the case of A-Z."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def known_values(tables: dict[str, DataFrame], columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """``source, value`` for each distinct value of the given columns of each table, trimmed and in lower case."""
    parts = []
    for table, names in columns.items():
        cells = F.array(*(F.struct(F.lit(f"{table}.{c}").alias("source"), F.col(f"`{c}`").cast("string").alias("value")) for c in names))
        parts.append(tables[table].select(F.inline(cells)))
    value = F.regexp_replace(_folded(F.col("value")), r"^[\s\p{Z}]+|[\s\p{Z}]+\z", "")
    return reduce(DataFrame.union, parts).select("source", value.alias("value")).filter(F.length("value") >= LEAST_LENGTH).distinct()


@cache
def _word_characters() -> np.ndarray:
    """For every code point, whether it is a letter or a decimal digit."""
    return np.fromiter((c.isalpha() or c.isdecimal() for c in map(chr, range(sys.maxunicode + 1))), bool, sys.maxunicode + 1)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def _words(codes: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end."""
    turns = np.diff(in_word[codes].view(np.int8), prepend=0, append=0)
    return np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)


class SpanHashes:
    """Hashes any piece of one text in constant time, equal pieces alike wherever they stand."""

    def __init__(self, codes: np.ndarray) -> None:
        mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0xFF51AFD7ED558CCD)
        mixed = (mixed ^ (mixed >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
        mixed ^= mixed >> np.uint64(33)
        self.sums = []
        for factor in _FACTORS:
            powers, inverse = (np.cumprod(np.full(len(codes), f, np.uint64)) for f in (factor, pow(factor, -1, 1 << 64)))
            self.sums.append((np.concatenate(([np.uint64(0)], np.cumsum(mixed * powers))), inverse))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
        return [((sums[ends] - sums[starts]) * inverse[starts]).view(np.int64) for sums, inverse in self.sums]


def _hashed_values(known: DataFrame) -> DataFrame:
    """``source, key, key2`` of each value, with its number of ``words``, of marks before (``head``) and after (``tail``), and ``length``."""
    in_word = _word_characters()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(1).to_pylist()
            ends = np.cumsum([len(v) + 1 for v in values], dtype=np.int64) - 1
            starts = np.concatenate(([0], ends + 1))[: len(values)].astype(np.int64)
            codes = _code_points(_EDGE.join([*values, ""]))
            first, last = _words(codes, in_word)
            least, most = np.searchsorted(first, starts), np.searchsorted(first, ends)
            some = most > least
            first, last = np.append(first, 0), np.append(last, 0)
            head, tail = np.where(some, first[least] - starts, 0), np.where(some, ends - last[most - 1], 0)
            shapes = [pa.array(c.astype(np.int32)) for c in (most - least, head, tail, ends - starts)]
            hashes = [pa.array(h) for h in SpanHashes(codes).of(starts, ends)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *hashes, *shapes], ["source", "key", "key2", "words", "head", "tail", "length"])

    return known.select("source", "value").mapInArrow(run, "source string, key long, key2 long, words int, head int, tail int, length int")


def _bloom_filter(values: DataFrame, count: int) -> np.ndarray:
    """Bits by the last digits of ``key`` and of ``key2`` of all values, eight to a byte, the lowest first."""
    size = min(MOST_FILTER_BITS, max(1 << 15, 1 << (FILTER_BITS * count - 1).bit_length()))
    places = values.select(F.explode(F.array("key", "key2")).alias("key")).select((F.col("key").bitwiseAND(size - 1) + 1).alias("place"))
    parts = places.groupBy(F.bitmap_bucket_number("place").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))
    bits = np.zeros((size >> 15, 1 << 12), np.uint8)
    for part, found in parts.toLocalIterator():
        bits[part - 1] = np.frombuffer(found, np.uint8)
    return bits.reshape(-1)


def _may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the Bloom filter has the bit of each key."""
    places = keys & (8 * len(bits) - 1)
    return (bits[places >> 3] >> (places & 7).astype(np.uint8) & 1).view(bool)


def runs_like(codes: np.ndarray, in_word: np.ndarray, shape: tuple[int, int, int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all pieces of that shape that have one more mark on either side.

    ``shape`` is the number of words, of marks before and after them, and the least and greatest length.
    """
    words, head, tail, least, most = shape
    if not words:
        letters = np.concatenate(([0], np.cumsum(in_word[codes])))
        starts = np.arange(1, max(1, len(codes) - least))
        starts = starts[letters[starts + least + 1] == letters[starts - 1]]
        return starts, starts + least
    first, last = _words(codes, in_word)
    count = max(0, len(first) - words + 1)
    starts, ends = first[:count] - head, last[words - 1 :][:count] + tail
    before = np.concatenate(([0], last))[:count]
    after = np.concatenate((first, [len(codes)]))[words:][:count]
    fits = (starts > before) & (ends < after) & (ends - starts >= least) & (ends - starts <= most)
    return starts[fits], ends[fits]


def _runs(texts: DataFrame, shapes: list[tuple[int, int, int, int, int]], bits: np.ndarray) -> DataFrame:
    """``place, row, key, key2`` of the pieces of ``texts`` (``place, row, text``) that have one of the shapes and pass the Bloom filter.

    The texts of a batch are searched as one, in blocks that overlap by more than
    the longest value; what lies on an edge between texts or blocks is no piece.
    """
    in_word = _word_characters()
    overlap = max((s[-1] for s in shapes), default=0) + 2
    step = max(BLOCK, overlap)
    known = texts.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).to_pylist()
            begins = np.cumsum([0, *map(len, texts)])[:-1]
            codes = _code_points("".join(texts))
            for at in range(0, len(codes), step):
                block = codes[at : at + step + overlap]
                hashes = SpanHashes(block)
                for shape in shapes:
                    starts, ends = runs_like(block, in_word, shape)
                    key, key2 = hashes.of(starts, ends)
                    likely = np.flatnonzero(_may_hold(known.value, key))
                    likely = likely[_may_hold(known.value, key2[likely])]
                    owner = pa.array(np.searchsorted(begins, starts[likely] + at, "right") - 1)
                    columns = [batch.column(0).take(owner), batch.column(1).take(owner), pa.array(key[likely]), pa.array(key2[likely])]
                    yield pa.RecordBatch.from_arrays(columns, ["place", "row", "key", "key2"])

    return texts.mapInArrow(run, "place int, row long, key long, key2 long")


def _texts(table: DataFrame, places: list[tuple[str, str]], name: str) -> DataFrame | None:
    """``place, row, text`` for every string of a table, at any depth; ``places`` gains its columns."""
    cells = []
    for field in table.schema.fields:
        texts = strings_within(F.col(f"`{field.name}`"), field.dataType)
        if texts is not None:
            cells.append(F.struct(F.lit(len(places)).alias("place"), texts.alias("texts")))
            places.append((name, field.name))
    if not cells:
        return None
    rows = table.select(F.monotonically_increasing_id().alias("row"), F.explode(F.array(*cells)).alias("cell"))
    return rows.select("cell.place", "row", F.explode("cell.texts").alias("text"))


def residual_leaks(known: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Where values of ``known`` (``source, value``) still stand in stored redacted ``tables``.

    ``source, table_name, column_name, surviving_values, rows``; no value is shown. Case of
    A-Z makes no difference. What overlaps a placeholder is not counted. Only
    the shapes that values have (numbers of words and of marks around them) and the bits of their
    Bloom filter reach Spark's driver.
    """
    values = _hashed_values(known)
    marks = F.when(F.col("words") == 0, F.col("length")).alias("marks")
    found = values.groupBy("words", "head", "tail", marks).agg(F.min("length").alias("least"), F.max("length").alias("most"), F.count("*").alias("values")).collect()
    places: list[tuple[str, str]] = []
    parts = [p for name, df in tables.items() if (p := _texts(df, places, name)) is not None]
    none = known.sparkSession.createDataFrame([], "place int, row long, text string")
    texts = reduce(DataFrame.union, parts, none).filter(F.length("text") >= LEAST_LENGTH)
    marked = F.concat(F.lit(_EDGE), F.regexp_replace(_folded(F.col("text")), PLACEHOLDER_PATTERN.lower(), _EDGE), F.lit(_EDGE))
    count = sum(s["values"] for s in found)
    shapes = [(s.words, s["head"], s["tail"], s.least, s.most) for s in found]
    runs = _runs(texts.select("place", "row", marked.alias("text")), shapes, _bloom_filter(values, count))
    # Without a hint Spark takes the runs for as small as the files that they come from, and would broadcast them.
    values = values.select("source", "key", "key2").hint("broadcast" if count <= MOST_SENT_VALUES else "merge")
    leaks = runs.join(values, ["key", "key2"]).groupBy("source", "place").agg(
        F.count_distinct("key", "key2").alias("surviving_values"), F.count_distinct("row").alias("rows")
    )
    names = F.array(*(F.struct(F.lit(t).alias("table_name"), F.lit(c).alias("column_name")) for t, c in [*places, ("", "")]))
    return leaks.withColumn("at", F.get(names, F.col("place"))).select("source", "at.table_name", "at.column_name", "surviving_values", "rows")
