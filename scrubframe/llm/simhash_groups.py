"""Near-duplicate groups by SimHash with multi-index hashing.

A document's fingerprint has 64 bits; each is the majority vote of the hashes
of its word shingles. Two documents are linked if their fingerprints differ in
few bits. To find links without comparing pairs, the fingerprint is cut into
segments. Within each segment all values in a small Hamming ball are
enumerated, and the fingerprint is filed in a table under each of the values
that this gives, beside the unchanged other segments. Fingerprints that lie close enough meet under a common
value. Everyone who meets there is linked to the smallest one, after the
complete distance has been verified; a crowd of near copies thus adds
as many links as it has members, not as many as it has pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.llm.components import connected_components
from scrubframe.sources.storage import ensure_checkpoint_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEGMENT_BITS = 16
VOTES = 1 << 15


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The SimHash of one text: a bit is set if over half the shingle hashes set it."""
    words = text.lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    first = np.concatenate(([0], ends[: count - 1])).tolist()
    last = (ends[min(shingle_words, len(words)) - 1 :] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(first, last, strict=True)), np.uint64, count)
    votes = np.zeros(64, np.int64)
    for at in range(0, count, VOTES):
        some = hashes[at : at + VOTES].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<u8")[0])


def simhashes(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, simhash`` (the 64 bits as a signed long) of every document.

    Words are compared without regard to the case of A-Z. A text with fewer
    words than a shingle has one shingle; one without words, or NULL, has
    fingerprint 0.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            found = np.fromiter((fingerprint(t.as_buffer().to_pybytes() if t.is_valid else b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["doc_id", "simhash"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, f"doc_id {kind}, simhash long")


def hamming_links(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links between rows of ``node, simhash`` that join all within ``max_distance`` (0, 1 or 2) bits.

    Following the links reaches the same rows as linking every close pair would.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    flips = [0, *(1 << (segment + bit) for segment in range(0, 64, SEGMENT_BITS) for bit in range(SEGMENT_BITS))]
    flips = F.array(*(F.lit(f - (1 << 64) if f >> 63 else f).cast("long") for f in flips[: None if max_distance else 1]))
    # Every row becomes many, so the rows are first dealt over all tasks.
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    filed = nodes.repartition(tasks, "node").select("node", "simhash", F.explode(flips).alias("flip"))
    filed = filed.select(F.col("simhash").bitwiseXOR(F.col("flip")).alias("value"), "node")
    if max_distance == 1:
        # Both of a pair one bit apart meet under either of their own values.
        leads = nodes.select(F.col("simhash").alias("value"), F.col("node").alias("other"))
    else:
        leads = filed.groupBy("value").agg(F.min("node").alias("other"), F.count("*").alias("filed")).filter("filed > 1").drop("filed")
    met = filed.join(leads, "value").filter("node <> other").select("node", "other").distinct()
    ends = nodes.select(F.col("node").alias("other"), F.col("simhash").alias("other_simhash"))
    close = F.bit_count(F.col("simhash").bitwiseXOR(F.col("other_simhash"))) <= max_distance
    return met.join(nodes, "node").join(ends, "other").filter(close).select("node", "other")


def simhash_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    ``component_id`` is the smallest doc_id that links of at most
    ``max_distance`` bits lead to, the document's own included. Documents
    without doc_id take part in no links; theirs is the group of their exact
    fingerprint, or NULL. Rows that repeat a doc_id are all returned.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    prints = simhashes(documents, shingle_words).checkpoint()
    nodes = prints.groupBy("simhash").agg(F.min("doc_id").alias("node")).filter("node IS NOT NULL")
    groups = connected_components(hamming_links(nodes, max_distance))
    found = nodes.join(groups, "node", "left").select("simhash", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "simhash", "left").select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all stored documents."""
    return simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
