"""Removing passages that occur more than once, by difference-cover anchors.

A window of ``length`` consecutive words is repeated if the same words also start
anywhere else. Hashing every window of every document would move far more data than
the text itself. Instead, shorter anchors are hashed at the positions of a
difference cover: a set of residues modulo a period such that any two positions
can be shifted by one common amount, smaller than the period, onto covered ones.
So two equal windows, wherever they start, share an anchor that both have
hashed. An anchor that occurs once rules out all windows around it; from anchors that
occur again, the match is extended to the full windows that hold them, and these are
compared by 64-bit hashes.

Each task folds the repeats that it sees itself, so a passage that a third of
all documents share sends a few rows a task, and no group is ever gathered or paired up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scrubframe.llm.words import Words, blocks, hash_windows, hash_words, mix, split_words

WINDOW_WORDS = 35
FLUSH_ROWS = 1 << 20

#: Perfect difference covers: every distance modulo the period lies between two residues.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}


def cover_for(length: int) -> tuple[int, tuple[int, ...]]:
    """The longest period that leaves anchors of at least two fifths of a window, and its cover."""
    period = max(p for p in COVERS if p == 1 or length - p + 1 >= 0.4 * length)
    return period, COVERS[period]


def _within(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: its text, its position there, and how many words of the text start with it."""
    counts = np.diff(words.first)
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(text)) - words.first[text] + words.first[0]
    return text, place, counts[text] - place


class _Folder:
    """Collects hashed places and folds those that repeat within the task.

    Rows are kept short, since there are many: the mark of a text, whether its
    hash is known to repeat, and the place share one number.
    """

    def __init__(self) -> None:
        self.parts: list[tuple] = []
        self.size = self.flushed = 0

    def add(self, hashes: np.ndarray, block: pa.RecordBatch, text: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Take the places of one block; ``text`` is the row of each place."""
        marks = block.column("mark").to_numpy().astype(np.int64)[text] << 32
        self.parts.append((hashes, block.column("doc_id").take(pa.array(text)), marks | place))
        self.size += len(place)
        if self.size >= FLUSH_ROWS:
            yield from self.flush()

    def flush(self) -> Iterator[pa.RecordBatch]:
        """One row of each hash stands for all that share it; the others only go on to their document."""
        if self.size:
            hashes, ids, spots = zip(*self.parts, strict=True)
            hashes = np.concatenate(hashes)
            _, first, same, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
            again = counts[same] > 1
            other = again.copy()
            other[first] = False
            task = np.uint64(TaskContext.get().partitionId() << 40 | self.flushed << 24)
            own = mix(task + (np.arange(len(same), dtype=np.uint64) >> np.uint64(6)))
            self.flushed += 1
            hashes = np.where(other, own, hashes).view(np.int64)
            spots = np.concatenate(spots) | again.astype(np.int64) << 31
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.concat_arrays(ids), pa.array(spots)], ["hash", "doc_id", "spot"])
        self.parts, self.size = [], 0


def _repeated_places(hashed: DataFrame, name: str) -> DataFrame:
    """``doc_id, mark`` and all places in the document whose hash occurs again anywhere."""
    known = F.shiftright("spot", 31).bitwiseAND(1) == 1
    found = hashed.withColumn("rows", F.count("*").over(Window.partitionBy("hash"))).filter(known | (F.col("rows") > 1))
    place = F.col("spot").bitwiseAND((1 << 31) - 1).cast("int")
    return found.groupBy("doc_id", F.shiftright("spot", 32).cast("int").alias("mark")).agg(F.collect_list(place).alias(name))


def _joined(texts: DataFrame, places: DataFrame, name: str) -> DataFrame:
    """Texts with their places, which may be NULL."""
    places = places.select(F.col("doc_id").alias("__id"), F.col("mark").alias("__mark"), name)
    on = texts["doc_id"].eqNullSafe(places["__id"]) & (texts["mark"] == places["__mark"])
    return texts.join(places, on, "left").select("doc_id", "mark", "text", name)


def _marks(lists: pa.Array, first: np.ndarray, total: int) -> np.ndarray:
    """Which words of a block are named by lists of places, one list a text."""
    marked = np.zeros(total + 1, np.int64)
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    marked[first[rows] + lists.flatten().to_numpy(zero_copy_only=False)] = 1
    return marked


def _lists(column: pa.Array) -> pa.Array:
    """A column of lists that starts at offset 0 and has no NULLs."""
    return pa.array(column.to_pylist(), column.type).fill_null([]) if column.null_count else pa.concat_arrays([column])


def remove_repeated_passages(documents: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Documents without the words that lie in a repeated window of ``length`` words.

    ``documents`` has ``doc_id, text``. Returns ``doc_id, text`` (the words kept,
    joined by one space), ``n_words, n_removed``. All copies of a passage go, the first
    included; windows are judged on the input. NULL counts as empty. A row that
    repeats another has all its windows repeated. Memory follows the longest text.
    """
    if length < 1:
        raise ValueError("a window needs at least one word")
    period, cover = cover_for(length)
    anchor = length - period + 1
    covered = np.isin(np.arange(period), cover)
    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", F.hash("text").alias("mark"), F.coalesce("text", F.lit("")).alias("text"))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = _Folder()
        for batch in batches:
            for block in blocks(batch, "text"):
                words = split_words(block.column("text"))
                text, place, left = _within(words)
                at = np.flatnonzero(covered[place % period] & (left >= anchor) & (place + left >= length))
                if len(at):
                    # 48 bits are enough to rule windows out, and make for less to shuffle.
                    hashes = hash_windows(hash_words(words), anchor, 1)[at] >> np.uint64(16)
                    yield from folder.add(hashes, block, text[at], place[at])
        yield from folder.flush()

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        folder = _Folder()
        for batch in batches:
            for block in blocks(batch, "text"):
                words = split_words(block.column("text"))
                text, place, left = _within(words)
                marked = np.concatenate(([0], np.cumsum(_marks(_lists(block.column("anchors")), words.first, len(text)))))
                last = np.minimum(np.arange(len(text)) + period, len(text))
                at = np.flatnonzero((left >= length) & (marked[last] > marked[:len(text)]))
                if len(at):
                    hashes = hash_windows(hash_words(words), length, 2)[at]
                    yield from folder.add(hashes, block, text[at], place[at])
        yield from folder.flush()

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch, "text"):
                lists = _lists(block.column("windows"))
                out, total, gone = [], [], []
                for text, places in zip(block.column("text"), lists, strict=True):
                    words = text.as_buffer().to_pybytes().split()
                    total.append(len(words))
                    if len(places):
                        edges = np.zeros(len(words) + 1, np.int64)
                        starts = np.unique(places.values.to_numpy())
                        edges[starts] += 1
                        edges[starts + length] -= 1
                        words = [w for w, n in zip(words, np.cumsum(edges).tolist(), strict=False) if not n]
                    gone.append(total[-1] - len(words))
                    out.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays(
                    [block.column("doc_id"), pa.array(out, pa.binary()).cast(pa.string()), pa.array(total, pa.int64()), pa.array(gone, pa.int64())],
                    ["doc_id", "text", "n_words", "n_removed"],
                )

    rows = f"hash long, doc_id {kind}, spot long"
    found = texts.mapInArrow(anchors, rows)
    near = _joined(texts, _repeated_places(found, "anchors"), "anchors").filter("anchors IS NOT NULL")
    found = near.mapInArrow(windows, rows)
    last = _joined(texts, _repeated_places(found, "windows"), "windows")
    return last.mapInArrow(kept, f"doc_id {kind}, text string, n_words long, n_removed long")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every stored document without repeated passages of 35 words."""
    kept = remove_repeated_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
