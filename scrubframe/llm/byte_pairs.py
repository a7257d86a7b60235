"""Byte-level byte-pair encoding of whole texts, and decoding.

A text is split by a pattern, and each piece is encoded by merging its
neighbouring parts in the order of their ranks. Pieces that were not seen
before are encoded together: those of similar length form a padded matrix of
token ids, and in each round every row merges its leftmost pair of the lowest
rank. Pair ranks come from a hash table held in arrays, and merged rows
are compacted in place.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.llm.words import RecentlyUsed, blocks

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
MATRIX_BYTES = 256
CACHE_BYTES = 50 << 20
ROWS = 4096
NONE = np.int64(1) << 40
MIX = np.uint64(0x9E3779B97F4A7C15)


class PairMerger:
    """Merges pairs of ids in the order of the id that each gives.

    ``pairs`` maps ``left << 32 | right`` to the id of the two joined. It is kept as a hash table with open addressing.
    """

    def __init__(self, pairs: dict[int, int]):
        bits = (4 * len(pairs)).bit_length()
        self.shift = np.uint64(64 - bits)
        self.keys = np.full(1 << bits, -1, np.int64)
        self.joined = np.full(1 << bits, NONE, np.int64)
        keys, joined = np.array(list(pairs), np.int64), np.array(list(pairs.values()), np.int64)
        at = self._slot(keys)
        while len(keys):
            free = self.keys[at] == -1
            self.keys[at[free]] = keys[free]
            mine = self.keys[at] == keys
            self.joined[at[mine]] = joined[mine]
            keys, joined, at = keys[~mine], joined[~mine], (at[~mine] + 1) % len(self.keys)

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * MIX) >> self.shift).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id of each pair joined, which is its rank, or NONE."""
        keys = left << 32 | right
        out = np.full(keys.shape, NONE, np.int64)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        keys = keys.ravel()[todo]
        at = self._slot(keys)
        flat = out.ravel()
        while len(todo):
            found = self.keys[at]
            hit = found == keys
            flat[todo[hit]] = self.joined[at[hit]]
            on = ~hit & (found != -1)
            todo, keys, at = todo[on], keys[on], (at[on] + 1) % len(self.keys)
        return flat.reshape(out.shape)

    def merge(self, flat: np.ndarray, sizes: np.ndarray) -> list[bytes]:
        """Merge the ids of each piece as far as they go, into little-endian 32-bit integers.

        ``flat`` holds the ids of all pieces and ``sizes`` how many each has, one at least.
        Pieces of similar length are merged together.
        """
        starts = np.cumsum(sizes) - sizes
        order = np.argsort(sizes, kind="stable")
        out = np.empty(len(sizes), object)
        for at in range(0, len(order), ROWS):
            some = order[at : at + ROWS]
            inside = np.arange(sizes[some[-1]] + 1) < sizes[some, None]
            ids = np.full(inside.shape, -1, np.int64)
            ids[inside] = flat[(starts[some, None] + np.arange(inside.shape[1]))[inside]]
            merged = self._merge_rows(ids)
            ends = 4 * np.cumsum((merged >= 0).sum(axis=1))
            joined = merged[merged >= 0].astype("<u4").tobytes()
            out[some] = [joined[a:b] for a, b in pairwise([0, *ends.tolist()])]
        return out.tolist()

    def _merge_rows(self, ids: np.ndarray) -> np.ndarray:
        """Rounds of merges over one matrix of ids, padded with -1; each round merges the leftmost best pair of every row."""
        ranks = self._rank(ids[:, :-1], ids[:, 1:])
        active, done = np.arange(len(ids)), ids.copy()
        while len(active):
            at = ranks.argmin(axis=1)
            rows = np.arange(len(active))
            best = ranks[rows, at]
            going = best < NONE
            done[active[~going], : ids.shape[1]] = ids[~going]
            done[active[~going], ids.shape[1] :] = -1
            active, ids, ranks, at, best = active[going], ids[going], ranks[going], at[going], best[going]
            if not len(active):
                break
            rows = np.arange(len(active))
            ids[rows, at] = best
            later = np.arange(ids.shape[1] - 1)[None, :] > at[:, None]
            ids[:, :-1] = np.where(later, ids[:, 1:], ids[:, :-1])
            ids[:, -1] = -1
            later = later[:, :-1]
            ranks[:, :-1] = np.where(later, ranks[:, 1:], ranks[:, :-1])
            ranks[:, -1] = NONE
            ranks[rows, at] = self._rank(ids[rows, at], ids[rows, at + 1])
            before = np.maximum(at - 1, 0)
            ranks[rows, before] = np.where(at > 0, self._rank(ids[rows, before], ids[rows, before + 1]), ranks[rows, before])
            longest = int((ids >= 0).sum(axis=1).max())
            ids, ranks = ids[:, : longest + 1], ranks[:, : longest]
        return done


class BytePairs:
    """Encoder and decoder for one file of ranks: a base64 token and its id on each line."""

    def __init__(self, ranks: bytes):
        self.ids = {base64.b64decode(t): int(i) for t, i in (line.split() for line in ranks.splitlines() if line)}
        self.tokens = {i: t for t, i in self.ids.items()}
        self.byte = np.array([self.ids[bytes([b])] for b in range(256)], np.int64)
        self.cache = RecentlyUsed(CACHE_BYTES)
        self.split = regex.compile(SPLIT)
        pairs = {}
        for token, i in self.ids.items():
            for cut in range(1, len(token)):
                left, right = self.ids.get(token[:cut]), self.ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = i
        self.merger = PairMerger(pairs)

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """The same merges for one long piece, with its pairs in a queue."""
        ids = self.byte[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids)), -1], [-1, *range(len(ids) - 1)]
        texts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        queue = [(r, i, a + b) for i, (a, b) in enumerate(pairwise(texts)) if (r := self.ids.get(a + b)) is not None]
        heapq.heapify(queue)
        while queue:
            rank, i, joined = heapq.heappop(queue)
            j = after[i]
            if texts[i] is None or j < 0 or texts[i] + texts[j] != joined:
                continue
            texts[i], texts[j], ids[i], after[i] = joined, None, rank, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := self.ids.get(texts[a] + texts[b])) is not None:
                    heapq.heappush(queue, (r, a, texts[a] + texts[b]))
        return np.array([i for i, t in zip(ids, texts, strict=True) if t is not None])

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces, by length, into the cache."""
        rest: list[str] = []
        for piece in pieces:
            raw = piece.encode()
            if (known := self.ids.get(raw)) is not None:
                self.cache.update([(piece, known.to_bytes(4, "little"))])
            elif len(raw) > MATRIX_BYTES:
                self.cache.update([(piece, self._merge_long(raw).astype("<u4").tobytes())])
            else:
                rest.append(piece)
        raw = [piece.encode() for piece in rest]
        merged = self.merger.merge(self.byte[np.frombuffer(b"".join(raw), np.uint8)], np.array([*map(len, raw)], np.int64))
        self.cache.update(zip(rest, merged, strict=True))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        split = [self.split.findall(text) for text in texts]
        self._learn(self.cache.missing(set().union(*split)))
        for pieces in split:
            yield b"".join(map(self.cache.__getitem__, pieces))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that a run of ids stands for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def coder(ranks: bytes) -> BytePairs:
    """The encoder for a file of ranks, built once in each worker."""
    return BytePairs(ranks)


def encode_texts(texts: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``doc_id, text``.

    ``ids`` are the token ids as little-endian unsigned 32-bit integers, and
    ``decoded`` the bytes that these ids stand for, which are the text again.
    NULL counts as empty and has no ids. Rows that repeat are each encoded.
    """
    with open(ranks_path, "rb") as file:
        ranks = texts.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = coder(ranks.value)
        for batch in batches:
            for block in blocks(batch, "text"):
                ids = list(pairs.encode([t or "" for t in block.column("text").to_pylist()]))
                decoded = [pairs.decode(i) for i in ids]
                yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary())], ["doc_id", "ids", "decoded"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, decoded binary")


def document_token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes, for every stored document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encoded = encode_texts(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, RANKS))
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
