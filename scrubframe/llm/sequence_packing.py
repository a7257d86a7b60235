"""Packing tokenised documents into training sequences of one length.

The cost of a piece of n tokens is estimated as n + n * n / sequence length:
a linear part for the layers and a quadratic one for attention. Pieces are
taken in descending order, and each goes to the sequence of lowest cost that
still has room for it. Documents may be cut: what is longer than a sequence
fills sequences of its own, and a piece that fits nowhere is cut to the room
that is left.

Documents are packed in groups of about a million tokens, each within one
task, so nothing is shuffled and memory is bounded. What does not fill a last
sequence of a group is cut into sequences whose lengths are powers of two,
which need no padding.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from scrubframe.llm.byte_pairs import PairMerger
from scrubframe.llm.words import RecentlyUsed, blocks

TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_TOKENS = 1 << 20
#: Ids of words, and of the pieces that words are cut into; each cache may hold twice as much for a while.
CACHE_BYTES = 40 << 20
PIECE_CACHE_BYTES = 12 << 20
PLAIN_BYTES = 64
#: ASCII and Latin-1 letters: one lower-case form each, whatever stands beside them, and none that combine.
PLAIN_CHARACTERS = [chr(c) for c in (*range(0x21, 0x7F), *range(0xC0, 0xD7), *range(0xD8, 0xF7), *range(0xF8, 0x100))]
PLAIN = re.compile(rb"(?:[!-~]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])+")
#: Stands between the ids of two words; no id has these bytes.
LINE = b"\xff" * 4


class WordEncoder:
    """Encodes with a tokenizer that never joins text across white space, and keeps the ids of known words.

    Most words are plain Latin text. Their pairs are merged for thousands of words at a time,
    by the tokenizer's own vocabulary; all other words go through the tokenizer.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.cache, self.pieces = RecentlyUsed(CACHE_BYTES), RecentlyUsed(PIECE_CACHE_BYTES)
        parts = json.loads(definition)
        self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"] + "|\n")
        vocab, end = parts["model"]["vocab"], parts["model"]["end_of_word_suffix"]
        self.byte = np.full((2, 256), -1, np.int64)
        for c in PLAIN_CHARACTERS:
            for byte, letter in zip(c.encode(), ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c)[0][0], strict=True):
                self.byte[:, byte] = vocab[letter], vocab[letter + end]
        self.merger = PairMerger({vocab[a] << 32 | vocab[b]: vocab[a + b] for a, b in parts["model"]["merges"]})

    def _learn_pieces(self, pieces: list[str]) -> None:
        """Merge new pieces of plain words; the last byte of a piece has an id of its own."""
        raw = [piece.encode() for piece in pieces]
        flat, sizes = np.frombuffer(b"".join(raw), np.uint8), np.array([*map(len, raw)], np.int64)
        last = np.zeros(len(flat), np.int64)
        last[np.cumsum(sizes) - 1] = 1
        self.pieces.update(zip(pieces, self.merger.merge(self.byte[last, flat], sizes), strict=True))

    def _learn(self, new: set[bytes]) -> None:
        """Encode new words; plain ones go through as the lines of one text."""
        plain = [w for w in new if len(w) <= PLAIN_BYTES and PLAIN.fullmatch(w)]
        if plain:
            flat = self.split.findall(b"\n".join(plain).decode().lower())
            new_pieces = self.pieces.missing(set(flat))
            if "\n" in new_pieces:
                self.pieces.update([("\n", LINE)])
            self._learn_pieces(list(new_pieces - {"\n"}))
            self.cache.update(zip(plain, b"".join(map(self.pieces.__getitem__, flat)).split(LINE), strict=True))
        rest = list(new.difference(plain))
        found = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        self.cache.update((word, np.array(f.ids, "<u4").tobytes()) for word, f in zip(rest, found, strict=True))

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        split = [text.lower().split() for text in texts]
        self._learn(self.cache.missing(set().union(*split)))
        for words in split:
            yield b"".join(map(self.cache.__getitem__, words))


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """The encoder for a tokenizer's definition, built once in each worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordEncoder(definition)


def cost(tokens: int, size: int) -> float:
    """Estimated cost of a piece: linear, and quadratic for attention within it."""
    return tokens + tokens * tokens / size


def pack(lengths: list[int], size: int) -> Iterator[tuple[int, int, int, int, int]]:
    """``document, start, length, sequence, offset`` of the pieces of one group of documents."""
    rest, sequence = [], 0
    for document, length in enumerate(lengths):
        for start in range(0, length - length % size, size):
            yield document, start, size, sequence, 0
            sequence += 1
        if length % size:
            rest.append((length % size, document, length - length % size))
    total = sum(r[0] for r in rest)
    tail = [1 << b for b in reversed(range(size.bit_length())) if (total % size) >> b & 1]
    rooms = [size] * (total // size) + tail
    room, spent = np.array(rooms, np.int64), np.zeros(len(rooms))
    for length, document, start in sorted(rest, key=lambda r: (-r[0], r[1])):
        while length:
            # The lowest cost with room for the whole piece; else the most room there is, and a cut.
            s = int(np.where(room >= length, spent, np.inf).argmin())
            if room[s] < length:
                s = int(room.argmax())
            piece = min(length, int(room[s]))
            yield document, start, piece, sequence + s, rooms[s] - int(room[s])
            room[s] -= piece
            spent[s] += cost(piece, size)
            start += piece
            length -= piece


def pack_sequences(documents: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The pieces into which all documents are cut, and where each lies.

    ``documents`` has ``doc_id, text``; NULL counts as empty, and an empty text
    still has its end token. Returns ``doc_id, start`` (tokens of the document
    before the piece), ``length, ids`` (little-endian unsigned 32-bit),
    ``doc_tokens, sequence_id, offset``. Rows that repeat are each packed.
    ``size`` must be a power of two.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("the sequence length must be a power of two")
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(definition.value)
        sequences = TaskContext.get().partitionId() << 33
        keys, ids, held = [], [], 0

        def packed() -> pa.RecordBatch:
            pieces = list(pack([len(i) // 4 for i in ids], size))
            document, start, length, sequence, offset = (np.array(c, np.int64) for c in zip(*pieces, strict=True))
            cut = [ids[d][4 * s : 4 * (s + n)] for d, s, n, _, _ in pieces]
            total = np.array([len(i) // 4 for i in ids], np.int64)[document]
            key = pa.concat_arrays(keys).take(pa.array(document))
            return pa.RecordBatch.from_arrays(
                [key, pa.array(start), pa.array(length), pa.array(cut, pa.binary()), pa.array(total), pa.array(sequence + sequences), pa.array(offset)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )

        for batch in batches:
            for block in blocks(batch, "text"):
                found = [i + end for i in words.encode([t or b"" for t in block.column("text").to_pylist()])]
                keys.append(block.column("doc_id"))
                ids += found
                held += sum(map(len, found)) // 4
                if held >= GROUP_TOKENS:
                    out = packed()
                    yield out
                    sequences += 1 + out.column("sequence_id").to_numpy().max() - sequences
                    keys, ids, held = [], [], 0
        if ids:
            yield packed()

    kind = documents.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return documents.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(run, schema)


def _crc32(ids: DataFrame) -> DataFrame:
    """Pieces with the checksum of their ids in place of the ids."""
    return ids.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every piece of every stored document in sequences of 2048 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return _crc32(pack_sequences(spark.read.parquet(f"{data_dir}/documents.parquet"), os.path.join(folder, TOKENIZER)))
