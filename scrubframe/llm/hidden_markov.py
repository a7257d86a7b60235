"""Scoring text with a hidden Markov language model.

Latent states emit words and follow each other. The model is trained by
Baum-Welch: forward and backward recursions over the documents give expected
counts, and the new model is made from their sums. The score of a text is its
exact log likelihood by the scaled forward recursion.

Every word has its own counts by state. Rounds of training share them within
classes: the most frequent words (at most 16,384) are a class each, all others share one with the words that have
the same last two bytes. These classes are few, so they are added up by Spark's driver and sent to all workers.
A last pass then counts each remaining word by itself. They are too many to be sent
to all: their counts stay a distributed table, divided by hash into buckets. Documents are handled in chunks
of about two million words; each chunk sends its counts to the buckets and gets
back the sums for its own words. A rare word's share among those of its class
is counted with one more occurrence, spread over the states as
all of those are; this also gives a share to words never seen.

Texts are taken whole, in training as in scoring.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubframe.llm.language_profiles import held_out
from scrubframe.llm.words import Words, blocks, hash_words, split_words
from scrubframe.sources.storage import ensure_checkpoint_dir

STATES = 8
FREQUENT_WORDS = 1 << 14
ENDINGS = 512
ROUNDS = 5
#: Each state counts as having emitted so many words by their overall frequency, so that nothing is impossible.
PRIOR = 50
#: Texts are trained on and scored side by side, up to about so many words at once.
BATCH_WORDS = 1 << 19
FLUSH = 1 << 20
CHUNK_WORDS = 1 << 21
#: Sums of all classes travel in so many parts.
PIECES = 32
#: The sums of so many tasks are added up by one; its sums are added in turn.
TASKS_ADDED = 1000
#: At least so many buckets of rare words, and one for each so many words of the corpus.
BUCKETS = 1 << 10
BUCKET_WORDS = 1 << 23


class Vocabulary(NamedTuple):
    """Frequent words by hash (sorted), with their class and count, and the totals of all classes."""

    hashes: np.ndarray
    counts: np.ndarray
    rare_size: np.ndarray
    tokens: int
    distinct: int
    texts: int

    @property
    def classes(self) -> int:
        """Frequent words first, then endings, then the end of a text."""
        return len(self.hashes) + ENDINGS + 1


class Model(NamedTuple):
    """Probabilities of the first state, of the next state, and of each class (rows) by state.

    ``lean`` has the share of each state in the occurrences of each class of rare words.
    """

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    lean: np.ndarray | None = None


class Chunk(NamedTuple):
    """Texts by class, with a number of its own for each rare word, and those words (sorted by hash) with their class."""

    texts: list[np.ndarray]
    hashes: np.ndarray
    endings: np.ndarray


def _endings(words: Words) -> np.ndarray:
    """The class of a word among rare ones, from its last two bytes."""
    last = words.data[words.ends - 1].astype(np.int64)
    before = words.data[np.maximum(words.ends - 2, 0)].astype(np.int64) * (words.ends - words.starts > 1)
    return (last * 256 + before) * 40503 % 65521 % ENDINGS


def count_words(documents: DataFrame) -> DataFrame:
    """``hash, ending, n`` of every distinct word; words are told apart by a 64-bit hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def merged() -> tuple:
            hashes, endings, counts = (np.concatenate(c) for c in zip(*held, strict=True))
            hashes, first, at = np.unique(hashes, return_index=True, return_inverse=True)
            return hashes, endings[first], np.bincount(at, counts).astype(np.int64)

        for batch in batches:
            for block in blocks(batch, "text"):
                words = split_words(block.column("text"), lower=True)
                held.append((hash_words(words).view(np.int64), _endings(words), np.ones(len(words.starts), np.int64)))
                if sum(len(h[0]) for h in held) > FLUSH:
                    held = [merged()]
                    if len(held[0][0]) > FLUSH // 2:
                        yield pa.RecordBatch.from_arrays([pa.array(c) for c in held[0]], ["hash", "ending", "n"])
                        held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in merged()], ["hash", "ending", "n"])

    counts = documents.select("text").mapInArrow(run, "hash long, ending long, n long")
    return counts.groupBy("hash", "ending").agg(F.sum("n").alias("n"))


def learn_vocabulary(counts: DataFrame, documents: int, frequent: int = FREQUENT_WORDS) -> Vocabulary:
    """Totals, the most frequent words and the sizes of the classes of rare ones."""
    # Words are first counted by the size of their count, so that few more than those wanted are sorted.
    size = F.floor(F.log2("n") * 8)
    least, words = 0, 0
    for least, n in sorted(counts.groupBy(size).count().collect(), reverse=True):
        words += n
        if words >= frequent:
            break
    top = counts.filter(size >= least).orderBy(F.desc("n"), "hash").limit(frequent).select("hash", "ending", "n").collect()
    sizes = np.zeros(ENDINGS, np.int64)
    tokens, distinct = documents, int(documents > 0)
    for ending, n, words in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect():
        sizes[ending] = n + words
        tokens, distinct = tokens + n, distinct + words
    for row in top:
        sizes[row["ending"]] -= row["n"] + 1
    top.sort(key=lambda row: row["hash"])
    return Vocabulary(np.array([r["hash"] for r in top], np.int64), np.array([r["n"] for r in top], np.int64), sizes + 1, tokens, distinct, documents)


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``chunk, doc_id, held_out, classes, rare`` for each document.

    ``classes`` holds a 16-bit class for each word and the end, ``rare`` the 64-bit hash of each rare word.
    """
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        chunk, held = TaskContext.get().partitionId() << 33, 0
        for batch in batches:
            for block in blocks(batch, "text"):
                words = split_words(block.column("text"), lower=True)
                if held >= CHUNK_WORDS:
                    chunk, held = chunk + 1, 0
                held += len(words.starts)
                hashes = hash_words(words).view(np.int64)
                at = np.searchsorted(known.hashes, hashes)
                rare = np.ones(len(at), bool) if not len(known.hashes) else known.hashes[np.minimum(at, len(known.hashes) - 1)] != hashes
                classes = np.where(rare, len(known.hashes) + _endings(words), at).astype("<u2")
                end = np.array([known.classes - 1], "<u2").tobytes()
                edges = list(zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True))
                rare_at = np.concatenate(([0], np.cumsum(rare)))
                rare_hashes = hashes[rare]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(block.num_rows, chunk)),
                        *(block.column(c) for c in ("doc_id", "held_out")),
                        pa.array([classes[a:b].tobytes() + end for a, b in edges], pa.binary()),
                        pa.array([rare_hashes[rare_at[a] : rare_at[b]].tobytes() for a, b in edges], pa.binary()),
                    ],
                    ["chunk", "doc_id", "held_out", "classes", "rare"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "held_out", "text").mapInArrow(run, f"chunk long, doc_id {kind}, held_out boolean, classes binary, rare binary")


def first_model(vocabulary: Vocabulary, states: int) -> Model:
    """A start for training: states keep to themselves, and each prefers other classes, by a fixed random draw."""
    rng = np.random.default_rng(7)
    share = np.concatenate((vocabulary.counts, vocabulary.rare_size, [1])) + 1.0
    emit = share[:, None] * rng.gamma(0.5, 2.0, (len(share), states)) + 1e-3 * share[:, None]
    move = np.full((states, states), 0.1 / max(1, states - 1))
    np.fill_diagonal(move, 0.9 if states > 1 else 1.0)
    return Model(np.full(states, 1 / states), move, emit / emit.sum(axis=0))


class Batch(NamedTuple):
    """Texts side by side: first all first words, then all second words, and so on; longer texts come first.

    ``starts`` has the place of each step's first word, ``running`` how many texts are that long, ``order`` the texts.
    """

    classes: np.ndarray
    starts: list[int]
    running: list[int]
    order: np.ndarray


def side_by_side(texts: list[np.ndarray]) -> Batch:
    """Texts (none of them empty) as a batch."""
    sizes = np.array([*map(len, texts)])
    order = np.argsort(-sizes, kind="stable")
    running = len(texts) - np.cumsum(np.bincount(sizes))[:-1]
    starts = np.cumsum(running) - running
    rank = np.empty(len(texts), np.int64)
    rank[order] = np.arange(len(texts))
    place = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    classes = np.empty(len(place), np.int64)
    classes[starts[place] + np.repeat(rank, sizes)] = np.concatenate(texts)
    return Batch(classes, starts.tolist(), running.tolist(), order)


def batches_of(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """Places of texts of similar length, up to ``BATCH_WORDS`` words together."""
    sizes = np.array([*map(len, texts)])
    order = np.argsort(sizes, kind="stable")
    return iter(np.split(order, np.flatnonzero(np.diff(np.cumsum(sizes[order]) // BATCH_WORDS)) + 1))


def expected_counts(model: Model, texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected starts, moves and emissions over whole texts, by forward and backward recursion."""
    batch = side_by_side(texts)
    emitted = model.emit.astype(np.float32)[batch.classes]
    ahead = np.empty_like(emitted)
    move, back_move = model.move.astype(np.float32), np.ascontiguousarray(model.move.T, np.float32)
    ones = np.ones((len(move), 1), np.float32)
    now = np.tile(model.start.astype(np.float32), (len(texts), 1))
    steps = list(zip(batch.starts, batch.running, strict=True))
    for t, (at, n) in enumerate(steps):
        here = emitted[at : at + n]
        now = (now[:n] @ move if t else now) * here
        scale = now @ ones
        now /= scale
        here /= scale
        ahead[at : at + n] = now
    moves = np.zeros((len(move), len(move)))
    back = np.ones_like(ahead[: len(texts)])
    for t in range(len(steps) - 1, 0, -1):
        (at, n), (before, _) = steps[t], steps[t - 1]
        after = emitted[at : at + n] * back[:n]
        moves += ahead[before : before + n].T @ after
        ahead[at : at + n] *= back[:n]
        back[:n] = after @ back_move
    ahead[: len(texts)] *= back
    emits = np.stack([np.bincount(batch.classes, ahead[:, s], len(model.emit)) for s in range(len(move))], axis=1)
    return ahead[: len(texts)].sum(axis=0, dtype=np.float64), moves * model.move, emits


def log_likelihoods(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """The log10 likelihood of each whole text, by the scaled forward recursion."""
    batch = side_by_side(texts)
    total, ones = np.zeros(len(texts)), np.ones((len(model.move), 1))
    now = np.tile(model.start, (len(texts), 1))
    for t, (at, n) in enumerate(zip(batch.starts, batch.running, strict=True)):
        now = (now[:n] @ model.move if t else now) * model.emit[batch.classes[at : at + n]]
        scale = now @ ones
        now /= scale
        total[:n] += np.log10(scale[:, 0])
    out = np.zeros(len(texts))
    out[batch.order] = total
    return out


def all_counts(model: Model, texts: list[np.ndarray]) -> np.ndarray:
    """Expected counts over any number of texts: one row of starts, then moves, then emissions."""
    sums = np.zeros((1 + len(model.move) + len(model.emit), len(model.move)))
    if texts:
        for places in batches_of(texts):
            starts, moves, emits = expected_counts(model, [texts[i] for i in places])
            sums += np.concatenate((starts[None], moves, emits))
    return sums


def read_chunk(rows: pa.Table, classes: int) -> Chunk:
    """The texts of a chunk; its rare words are numbered from ``classes`` on."""
    sizes = np.array([len(c) // 2 for c in rows["classes"].to_pylist()])
    flat = np.frombuffer(b"".join(rows["classes"].to_pylist()), "<u2").astype(np.int64)
    hashes, first, at = np.unique(np.frombuffer(b"".join(rows["rare"].to_pylist()), np.int64), return_index=True, return_inverse=True)
    rare = np.flatnonzero((flat >= classes - 1 - ENDINGS) & (flat < classes - 1))
    endings = flat[rare[first]]
    flat[rare] = classes + at
    return Chunk(np.split(flat, np.cumsum(sizes)[:-1]), hashes, endings)


def _count_type(states: int) -> np.dtype:
    """How counts of rare words travel: the sum over all states, and each state's share in 255ths."""
    return np.dtype([("n", "<f4"), ("share", "u1", (states,))])


def _to_send(counts: np.ndarray) -> np.ndarray:
    out = np.zeros(len(counts), _count_type(counts.shape[1]))
    out["n"] = counts.sum(axis=1)
    out["share"] = np.rint(255 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-30))
    return out


def _received(sent: list[bytes], states: int) -> np.ndarray:
    rows = np.frombuffer(b"".join(sent), _count_type(states))
    share = rows["share"].reshape(-1, states).astype(np.float64)
    return rows["n"][:, None] * share / np.maximum(share.sum(axis=1, keepdims=True), 1e-30)


def with_rare_words(model: Model, chunk: Chunk, counts: np.ndarray | None = None) -> Model:
    """The model with a row for each rare word of a chunk, up to the size of its class; without counts, all of a class are alike."""
    own = model.emit[chunk.endings]
    if counts is not None and model.lean is not None:
        own = own * (counts / model.lean[chunk.endings - (len(model.emit) - 1 - ENDINGS)] + 1)
    return model._replace(emit=np.concatenate((model.emit, own)))


def _next_model(sums: np.ndarray, states: int) -> Model:
    """The model that follows from the expected counts of all texts."""
    start, move, emit = sums[0] + 1e-3, sums[1 : 1 + states] + 1e-3, sums[1 + states :]
    lean = np.maximum(emit[-1 - ENDINGS : -1], 1e-9)
    share = emit.sum(axis=1, keepdims=True) + 1
    emit = emit + PRIOR * share / share.sum()
    return Model(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0), lean / lean.sum(axis=1, keepdims=True))


def _train_once(encoded: DataFrame, model: Model) -> Model:
    """One round of Baum-Welch over all documents to learn from; texts stay in their tasks, which send the sums of their classes."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    states = len(model.start)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, held, size = 0, [], 0
        for batch in batches:
            new = [np.frombuffer(t.as_buffer(), "<u2") for t in batch.column("classes")]
            held, size = held + new, size + sum(map(len, new))
            if size >= CHUNK_WORDS:
                sums, held, size = sums + all_counts(shared.value, held), [], 0
        sums = sums + all_counts(shared.value, held)
        parts = [p.astype("<f4").tobytes() for p in np.array_split(sums.ravel(), PIECES)]
        group = pa.array([TaskContext.get().partitionId() // TASKS_ADDED] * PIECES, pa.int32())
        yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), group, pa.array(parts, pa.binary())], ["piece", "tasks", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(p, "<f4").astype("<f8") for p in rows["sums"].to_pylist())
        return pa.table({"piece": rows["piece"][:1], "tasks": rows["tasks"][:1], "sums": pa.array([total.astype("<f4").tobytes()], pa.binary())})

    schema = "piece int, tasks int, sums binary"
    parts = encoded.filter("NOT held_out").select("classes").mapInArrow(count, schema)
    added = parts.groupBy("piece", "tasks").applyInArrow(add, schema)
    found = sorted(added.groupBy("piece").applyInArrow(add, schema).collect())
    return _next_model(np.frombuffer(b"".join(bytes(r["sums"]) for r in found), "<f4").astype("<f8").reshape(-1, states), states)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each chunk, which follow each other in a task."""
    held: list[pa.Table] = []
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        numbers = rows["chunk"].to_numpy()
        edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1).tolist(), len(numbers)]
        for a, b in pairwise(edges):
            if b > a and held and held[0]["chunk"][0].as_py() != numbers[a]:
                yield pa.concat_tables(held)
                held = []
            if b > a:
                held.append(rows.slice(a, b - a))
    if held:
        yield pa.concat_tables(held)


def count_rare_words(encoded: DataFrame, model: Model, buckets: int) -> DataFrame:
    """``chunk, bucket, sums``: the counts by state of each chunk's rare words in all documents, in the order of their hashes."""
    shared = encoded.sparkSession.sparkContext.broadcast(model)
    states, classes = len(model.start), len(model.emit)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _chunks(batches):
            chunk = read_chunk(rows, classes)
            texts = [t for t, out in zip(chunk.texts, rows["held_out"].to_pylist(), strict=True) if not out]
            words = _to_send(all_counts(with_rare_words(shared.value, chunk), texts)[1 + states + classes :])
            # Buckets are ranges of the hash, so sorted words are in the order of their buckets.
            bucket = ((chunk.hashes >> 32) + (1 << 31)) * buckets >> 32
            edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1).tolist(), len(bucket)]
            spans = [(a, b) for a, b in pairwise(edges) if b > a]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([int(bucket[a]) for a, _ in spans], pa.int64()),
                    pa.array([rows["chunk"][0].as_py()] * len(spans), pa.int64()),
                    pa.array([chunk.hashes[a:b].tobytes() for a, b in spans], pa.binary()),
                    pa.array([words[a:b].tobytes() for a, b in spans], pa.binary()),
                ],
                ["bucket", "chunk", "hashes", "sums"],
            )

    def add(rows: pa.Table) -> pa.Table:
        hashes = rows["hashes"].to_pylist()
        _, at = np.unique(np.frombuffer(b"".join(hashes), np.int64), return_inverse=True)
        words = _received(rows["sums"].to_pylist(), states)
        total = _to_send(np.stack([np.bincount(at, words[:, s]) for s in range(states)], axis=1))[at]
        ends = np.cumsum([0, *(len(h) // 8 for h in hashes)])
        return pa.table({"bucket": rows["bucket"], "chunk": rows["chunk"], "sums": pa.array([total[a:b].tobytes() for a, b in pairwise(ends)], pa.binary())})

    parts = encoded.select("chunk", "held_out", "classes", "rare").mapInArrow(count, "bucket long, chunk long, hashes binary, sums binary")
    return parts.groupBy("bucket").applyInArrow(add, "bucket long, chunk long, sums binary")


def score_documents(documents: DataFrame, states: int = STATES, rounds: int = ROUNDS, frequent: int = FREQUENT_WORDS) -> DataFrame:
    """Score every row of ``doc_id, text, held_out``, learning from those not held out.

    Words are compared without regard to the case of A-Z; NULL counts as empty,
    and each text ends with an end token. Returns ``doc_id, held_out, n_tokens, n_known``
    (tokens seen in training), ``train_tokens, base_score`` (log10 by single
    words) and ``score`` (log10 by the model). Without training documents every word is unseen. Rows that repeat
    are each learned from and scored.
    """
    if rounds < 1:
        raise ValueError("the model needs at least one round of training")
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    learned = documents.filter("NOT held_out")
    counts = count_words(learned).checkpoint()
    vocabulary = learn_vocabulary(counts, learned.count(), frequent)
    encoded = encode(documents, vocabulary).checkpoint()
    # Small tasks would each send the sums of all classes.
    encoded = encoded.coalesce(max(spark.sparkContext.defaultParallelism, vocabulary.tokens // CHUNK_WORDS))
    model = first_model(vocabulary, states)
    for _ in range(rounds if vocabulary.tokens else 0):
        model = _train_once(encoded, model)
    found = count_rare_words(encoded, model, max(BUCKETS, vocabulary.tokens // BUCKET_WORDS))
    return _scores(encoded, vocabulary, model, found)


def _scores(encoded: DataFrame, vocabulary: Vocabulary, model: Model, found: DataFrame) -> DataFrame:
    """Scores by the model and by single words, for each chunk."""
    shared = encoded.sparkSession.sparkContext.broadcast((vocabulary, model))

    def run(rows: pa.Table, sums: pa.Table) -> pa.Table:
        known, model = shared.value
        chunk = read_chunk(rows, known.classes)
        counts = _received(sums.sort_by("bucket")["sums"].to_pylist(), len(model.start))
        own = with_rare_words(model, chunk, counts)
        rare = np.rint(counts.sum(axis=1))
        none = np.zeros(ENDINGS)
        base = np.concatenate((np.log10(known.counts + 1), none, [np.log10(known.texts + 1)], np.log10(rare + 1)))
        within = np.concatenate((np.zeros(len(known.counts)), -np.log10(known.rare_size), [0]))
        within = np.concatenate((within, within[chunk.endings]))
        seen = np.concatenate((np.ones(len(known.counts), np.int64), none.astype(np.int64), [int(known.texts > 0)], (rare > 0).astype(np.int64)))
        sizes = np.array([len(t) for t in chunk.texts])
        first, flat = np.cumsum(sizes) - sizes, np.concatenate(chunk.texts)
        return pa.table(
            {
                **{c: rows[c] for c in ("doc_id", "held_out")},
                "n_tokens": sizes,
                "n_known": np.add.reduceat(seen[flat], first),
                "base": np.add.reduceat(base[flat], first),
                "score": log_likelihoods(own, chunk.texts) + np.add.reduceat(within[flat], first),
            }
        )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base double, score double"
    scored = encoded.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(run, schema)
    each = float(np.log10(vocabulary.tokens + vocabulary.distinct + 1))
    return scored.select(
        "doc_id", "held_out", "n_tokens", "n_known",
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_tokens") * each).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all stored documents; a seventh is held out from learning."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_documents(documents.select("doc_id", "text", held_out(7).alias("held_out")))
