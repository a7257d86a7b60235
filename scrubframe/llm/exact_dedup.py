"""Exact deduplication by Grace hashing.

Rows are dealt out to buckets by a hash of their content. A bucket too large
for memory is dealt out again, by the next bits of the hash, to spill files,
until each part fits an open-addressing table. The table compares complete
contents, so a shared hash alone never makes two rows equal. Before the shuffle each
task folds the copies that it holds itself: a text that makes up a third of
all rows sends one row a task.

Spill files have no name and vanish with the task that opened them; if an
executor is lost, Spark runs its tasks again from their input.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_BYTES = 32 << 20
COMPARED = 1000
FAN_BITS = 4

CONTENT, HASH, COPIES = "content", "hash", "copies"


def collapsed(text: Column) -> Column:
    """A text with each run of ASCII white space turned into one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def class_of(hashes: np.ndarray, contents: pa.Array) -> np.ndarray:
    """For each row, the first row with the same content.

    All rows probe an open-addressing table side by side. A free slot goes to
    the first row that asks; a row whose content differs from the slot's owner
    tries the next slot.
    """
    n = len(hashes)
    size = 1 << max(3, (2 * n - 1).bit_length())
    slots = np.full(size, n, np.int64)
    place = (hashes & np.uint64(size - 1)).astype(np.int64)
    first, rows = np.arange(n), np.arange(n)
    while len(rows):
        at = place[rows]
        free = slots[at] == n
        np.minimum.at(slots, at[free], rows[free])
        owner = slots[at]
        same = hashes[owner] == hashes[rows]
        for check in np.array_split(check := np.flatnonzero(same & (owner != rows)), len(check) // COMPARED + 1):
            same[check] = pc.equal(contents.take(pa.array(owner[check])), contents.take(pa.array(rows[check])))
        first[rows[same]] = owner[same]
        rows = rows[~same]
        place[rows] = (place[rows] + 1) & (size - 1)
    return first


def fold(rows: pa.Table, id_column: str) -> pa.Table:
    """One row for each content, that with the smallest id, and the sum of their copies."""
    if not rows.num_rows:
        return rows
    rows = rows.combine_chunks()
    first = class_of(rows.column(HASH).to_numpy().view(np.uint64), rows.column(CONTENT).chunk(0))
    order = pc.sort_indices(rows.select([id_column]), sort_keys=[(id_column, "ascending")], null_placement="at_end").to_numpy()
    _, kept = np.unique(first[order], return_index=True)
    classes = np.flatnonzero(first == np.arange(len(first)))
    copies = np.bincount(first, rows.column(COPIES).to_numpy(), len(first))[classes].astype(np.int64)
    at = rows.schema.get_field_index(COPIES)
    return rows.take(pa.array(order[kept])).set_column(at, rows.schema.field(at), pa.array(copies))


def _read(spilled) -> Iterator[pa.RecordBatch]:
    spilled.seek(0)
    with pa.ipc.open_stream(spilled) as reader:
        yield from reader


def grace_fold(batches: Iterator[pa.RecordBatch], id_column: str, limit: int, level: int = 0) -> Iterator[pa.Table]:
    """``fold`` over any number of rows, with about ``limit`` bytes of them in memory."""
    held: list[pa.Table] = []
    size, files, writers = 0, [], []

    def spill(rows: pa.Table) -> None:
        part = (rows.column(HASH).to_numpy().view(np.uint64) >> np.uint64(60 - FAN_BITS * level)) & np.uint64(15)
        for k, writer in enumerate(writers):
            if len(own := np.flatnonzero(part == k)):
                writer.write_table(rows.take(pa.array(own)))

    for batch in batches:
        rows = pa.Table.from_batches([batch])
        if writers:
            spill(rows)
            continue
        held.append(rows)
        size += rows.nbytes
        if size > limit:
            held = [fold(pa.concat_tables(held), id_column)]
            size = held[0].nbytes
            if size > limit // 2 and level < 64 // FAN_BITS - 1:
                files = [tempfile.TemporaryFile() for _ in range(1 << FAN_BITS)]
                writers = [pa.ipc.new_stream(f, rows.schema) for f in files]
                spill(held[0])
                held = []
    for writer in writers:
        writer.close()
    for file in files:
        with file:
            yield from grace_fold(_read(file), id_column, limit, level + 1)
    if held:
        yield fold(pa.concat_tables(held), id_column)


def _folded_by_task(batches: Iterator[pa.RecordBatch], id_column: str, limit: int) -> Iterator[pa.Table]:
    """Copies within a task folded as far as ``limit`` bytes at a time show them."""
    held, size = [], 0
    for batch in batches:
        held.append(pa.Table.from_batches([batch]))
        size += batch.nbytes
        if size > limit:
            yield fold(pa.concat_tables(held), id_column)
            held, size = [], 0
    if held:
        yield fold(pa.concat_tables(held), id_column)


def distinct_rows(
    rows: DataFrame, content: Column, id_column: str = "doc_id", copies: str | None = None,
    table_bytes: int = TABLE_BYTES,
) -> DataFrame:
    """One row of ``rows`` for each distinct ``content``: that with the smallest id.

    A NULL content equals an empty one, and a NULL id comes after all others;
    of rows that share id and content, any one stays. All columns are kept.
    ``copies`` names a further column for the number of rows that had the content.
    """
    names = {c: f"c{i}" for i, c in enumerate(rows.columns)}
    key = names[id_column]
    keyed = rows.select(*(F.col(f"`{c}`").alias(n) for c, n in names.items()), F.coalesce(content, F.lit("")).cast("binary").alias(CONTENT))
    keyed = keyed.withColumns({HASH: F.xxhash64(CONTENT), COPIES: F.lit(1).cast("long")})
    schema = keyed.schema

    def ahead(batches):
        for table in _folded_by_task(batches, key, table_bytes):
            yield from table.to_batches()

    def whole(batches):
        for table in grace_fold(batches, key, table_bytes):
            yield from table.to_batches()

    found = keyed.mapInArrow(ahead, schema).repartition(HASH).mapInArrow(whole, schema)
    kept = [F.col(n).alias(c) for c, n in names.items()]
    return found.select(*kept, *([F.col(COPIES).alias(copies)] if copies else []))


def exact_groups(documents: DataFrame) -> DataFrame:
    """For every document, which of the documents with the same text stays.

    Texts are compared with each run of white space as one space; NULL counts
    as empty. Returns ``doc_id, keep_id`` (the smallest doc_id with this text),
    ``group_size, kept, text_sha256``. Rows that repeat a doc_id and its text
    are all returned, each counted in ``group_size``.
    """
    texts = documents.select("doc_id", collapsed(F.col("text")).alias("text"))
    digest = F.sha2(F.col("text").cast("binary"), 256).alias("text_sha256")
    classes = distinct_rows(texts.select("doc_id", "text"), F.col("text"), copies="group_size")
    classes = classes.select(digest, F.col("doc_id").alias("keep_id"), "group_size")
    return (
        texts.select("doc_id", digest)
        .join(classes, "text_sha256")
        .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored document with the copy of its text that stays."""
    return exact_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
