"""Drawing documents whose words are distributed as in a target collection.

Documents and target texts are described by hashed word n-grams (Xie et al., "Data
Selection for Language Models via Importance Resampling", 2023). A bucket that is more
common in the target than in the corpus adds to a document's weight, and Gumbel noise
turns the highest weights into a random draw without replacement.

The corpus is counted by line: newlines cut texts into lines, the features of each
distinct line are counted once and multiplied by how often it occurs, and the n-grams that cross
from one line into the next are added from the documents themselves.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.llm.words import Words, blocks, split_words
from scrubframe.sources.storage import ensure_checkpoint_dir

BUCKETS = 10_000
#: ASCII characters other than letters and digits stand between words.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
#: The remainder of each byte, as CRC-32 continues with it.
_REMAINDERS = np.array([zlib.crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], np.uint32)
_SPACE = np.uint32(zlib.crc32(b" "))
LONG_WORD = 48


@lru_cache(maxsize=4096)
def _shift_table(size: int) -> np.ndarray:
    """What ``size`` further bytes do to a checksum, for each value of its four bytes.

    The checksum of two joined texts is that of the first, shifted by the length of the second, XOR that of the second.
    """
    zeros = bytes(size)
    table = np.zeros((4, 256), np.uint32)
    for bit in range(32):
        shifted = zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros)
        byte, low = bit // 8, 1 << bit % 8
        table[byte, low : 2 * low] = table[byte, :low] ^ np.uint32(shifted)
    return table


def _shifted(sums: np.ndarray, tables: np.ndarray, at: np.ndarray | int = 0) -> np.ndarray:
    """Checksums shifted by the table at ``at`` for each."""
    flat, base = tables.ravel(), np.asarray(at) * 1024
    out = flat[base + (sums & 255)]
    for byte in (1, 2, 3):
        out ^= flat[base + 256 * byte + (sums >> np.uint32(8 * byte) & np.uint32(255))]
    return out


def word_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each slice of bytes; all slices advance by one byte at a time."""
    sizes = ends - starts
    order = np.argsort(-sizes, kind="stable")
    long = int((sizes > LONG_WORD).sum())
    out = np.empty(len(starts), np.uint32)
    for i in order[:long].tolist():
        out[i] = zlib.crc32(data[starts[i] : ends[i]].tobytes())
    order = order[long:]
    at, state = starts[order], np.full(len(order), 0xFFFFFFFF, np.uint32)
    longer = len(order) - np.cumsum(np.bincount(sizes[order], minlength=1))
    for k, n in enumerate(longer.tolist()):
        if n:
            state[:n] = _REMAINDERS[(state[:n] ^ data[at[:n] + k]) & 255] ^ (state[:n] >> np.uint32(8))
    out[order] = ~state
    return out


def _starts(first: np.ndarray, count: int, length: int) -> np.ndarray:
    """Where a run of ``length`` words of one text starts."""
    ends = np.repeat(first[1:], np.diff(first))
    return np.flatnonzero(np.arange(count) + length <= ends)


def features(words: Words, across: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The first word and the bucket of every run of one, two and three words of each text.

    With ``across``, the line of each word, only runs that begin in one line and end in another.
    """
    count = len(words.starts)
    runs = [_starts(words.first, count, n) for n in (1, 2, 3)]
    used = np.ones(count, bool)
    if across is not None:
        runs = [r[across[r] != across[r + n]] for n, r in enumerate(runs)]
        used[:] = False
        for n, r in enumerate(runs):
            for k in range(n + 1):
                used[r + k] = True
    used = np.flatnonzero(used)
    if not len(used):
        return
    ones = np.zeros(count, np.uint32)
    ones[used] = word_checksums(words.data, words.starts[used], words.ends[used])
    sizes, at = np.unique(words.ends - words.starts, return_inverse=True)
    tables, one = np.stack([_shift_table(s) for s in sizes.tolist()]), _shift_table(1)

    def joined(sums: np.ndarray, following: np.ndarray) -> np.ndarray:
        return _shifted(_shifted(sums, one) ^ _SPACE, tables, at[following]) ^ ones[following]

    yield runs[0], ones[runs[0]] % BUCKETS
    yield runs[1], joined(ones[runs[1]], runs[1] + 1) % BUCKETS
    yield runs[2], joined(joined(ones[runs[2]], runs[2] + 1), runs[2] + 2) % BUCKETS


def _split(texts: pa.Array) -> Words:
    return split_words(texts, lower=True, separators=_SEPARATORS)


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket; NULL texts have none."""
    text = texts.select(F.col("text").alias("line")).dropna()
    lines = text.select(F.explode(F.split("line", "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("n"))

    def count(batches: Iterator[pa.RecordBatch], crossing: bool) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in blocks(batch, "line"):
                words = _split(block.column("line"))
                if crossing:
                    across = np.searchsorted(np.flatnonzero(words.data == 10), words.starts)
                    for _, buckets in features(words, across):
                        total += np.bincount(buckets, minlength=BUCKETS)
                else:
                    times = np.repeat(block.column("n").to_numpy(), np.diff(words.first))
                    for at, buckets in features(words):
                        total += np.bincount(buckets, times[at], BUCKETS).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    schema = "bucket long, n long"
    within = lines.mapInArrow(lambda rows: count(rows, False), schema)
    between = text.filter(F.col("line").contains("\n")).mapInArrow(lambda rows: count(rows, True), schema)
    out = np.zeros(BUCKETS, np.int64)
    for row in within.union(between).groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more common each bucket is in the target; one is added to every count."""
    s_all, t_all = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of every document; the weight adds up the gains of all its features."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                words = _split(block.column("text"))
                n_words = np.diff(words.first)
                text = np.repeat(np.arange(len(n_words)), n_words)
                weight, n_features = np.zeros(len(n_words), np.int64), np.zeros(len(n_words), np.int64)
                for at, buckets in features(words):
                    weight += np.bincount(text[at], gains[buckets], len(n_words)).astype(np.int64)
                    n_features += np.bincount(text[at], minlength=len(n_words))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(n_words), pa.array(n_features), pa.array(weight)], ["doc_id", "n_words", "n_features", "weight"]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """``doc_id, n_features, weight, score, rank`` for every row of ``documents``.

    ``percent`` of the documents with at least ``least_words`` words are drawn: those with
    the highest scores, of equal ones the smaller doc_id. ``rank`` is their place, and NULL for all others.
    NULL texts count as empty, and NULL ids as an empty id. Rows that repeat are each judged.

    All rows are sorted as one table over many tasks; a row's place is its place within its task plus
    the rows of the tasks before.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    weighed = weigh(documents, bucket_gains(bucket_counts(documents), bucket_counts(target)))
    digest = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("doc_id").cast("string")), 256)
    digest = F.when(F.col("doc_id").isNull(), F.sha2(F.lit(f"{seed}:"), 256)).otherwise(digest)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    noise = F.floor(F.lit(-1000) * F.log(-F.log(share)))
    scored = weighed.withColumns({"score": F.col("weight") + noise, "enough": F.col("n_words") >= least_words}).checkpoint()
    drawn = scored.filter("enough").count() * percent // 100
    placed = scored.orderBy(F.desc("enough"), F.desc("score"), "doc_id").withColumn("place", F.monotonically_increasing_id()).checkpoint()
    task = F.shiftright("place", 33).cast("int")
    sizes = dict(placed.groupBy(task).count().collect())
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0)))]).tolist()
    rank = F.get(F.lit(before), task) + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.select("doc_id", "n_features", "weight", "score", F.when(rank <= drawn, rank).cast("long").alias("rank"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A draw from all stored documents towards the words of the benchmark texts."""
    documents, target = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return resample(documents, target)
