"""Operators that prepare training text, compared with brute force on small, odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from scrubframe.llm import (
    byte_pairs,
    exact_dedup,
    hidden_markov,
    language_profiles,
    personal_data,
    phrase_fingerprints,
    sequence_packing,
    simhash_groups,
    substring_dedup,
    url_lists,
)

WORDS = [f"w{i}" for i in range(400)]


def _passage(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


#: Invented texts: NULL, empty, blank, copies, shared passages, repeats within a text, and one long word.
TEXTS = [
    None, "", " \t\n", "one", "One  one\tONE", "one one one", _passage(1, 90), _passage(1, 90), _passage(1, 90) + " x",
    _passage(2, 20) + " " + _passage(3, 50), _passage(4, 9) + "\n" + _passage(3, 50) + " " + _passage(5, 7),
    " ".join([_passage(6, 12)] * 6), "é" * 700, _passage(7, 3000), _passage(3, 35), _passage(3, 34),
]


@pytest.fixture(scope="module")
def documents(spark):
    """The texts with ids in no order, a column that clashes with results, one NULL id and one repeated row."""
    rows = [(100 - i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "no id", None), (94, TEXTS[6], "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, spot string").repartition(5)


@pytest.fixture(scope="module")
def nothing(documents):
    return documents.limit(0)


def _rows(df):
    return sorted(df.collect(), key=lambda r: str(r))


def test_exact_groups(documents, nothing):
    plain = [(r.doc_id, exact_key(r.text)) for r in documents.collect()]
    members = {}
    for i, key in plain:
        members.setdefault(key, []).append(i)
    want = [(i, min((x for x in members[k] if x is not None), default=None), len(members[k]), hashlib.sha256(k).hexdigest()) for i, k in plain]
    found = exact_dedup.exact_groups(documents)
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found.collect()) == Counter(want)
    assert not exact_dedup.exact_groups(nothing).count()


def exact_key(text):
    out, blank = bytearray(), False
    for b in (text or "").encode():
        space = b in b" \t\n\v\f\r"
        if not (space and blank):
            out += b" " if space else bytes([b])
        blank = space
    return bytes(out)


def test_exact_dedup_spills_and_keeps_all_columns(spark):
    df = spark.range(3000).select((3000 - F.col("id")).alias("doc_id"), F.concat(F.lit("t"), F.col("id") % 700).alias("text"), F.col("id").alias("hash"))
    kept = exact_dedup.distinct_rows(df, F.col("text"), copies="n", table_bytes=4096).collect()
    assert len(kept) == 700 and sum(r.n for r in kept) == 3000
    assert all(r.hash == 3000 - r.doc_id and r.doc_id <= 700 for r in kept)


def test_equal_hashes_do_not_make_equal_contents():
    import pyarrow as pa

    first = exact_dedup.class_of(np.zeros(5, np.uint64), pa.array([b"a", b"b", b"a", b"", b"b"]))
    assert first.tolist() == [0, 1, 0, 3, 1]


def test_repeated_passages_are_removed(documents, nothing):
    length, rows = 35, documents.collect()
    seen = Counter(tuple(w[i : i + length]) for r in rows for w in [(r.text or "").split()] for i in range(len(w) - length + 1))
    want = []
    for r in rows:
        words = (r.text or "").split()
        gone = {j for i in range(len(words) - length + 1) if seen[tuple(words[i : i + length])] > 1 for j in range(i, i + length)}
        want.append((r.doc_id, " ".join(w for j, w in enumerate(words) if j not in gone), len(words), len(gone)))
    assert Counter(map(tuple, substring_dedup.remove_repeated_passages(documents).collect())) == Counter(want)
    assert not substring_dedup.remove_repeated_passages(nothing).count()


def test_covers_bring_any_two_places_together():
    for period, cover in substring_dedup.COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def _simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_fingerprints(documents, nothing):
    found = simhash_groups.simhash_groups(documents)
    assert Counter((r.doc_id, r.fingerprint) for r in found.collect()) == Counter((r.doc_id, f"{_simhash(r.text):016x}") for r in documents.collect())
    assert not simhash_groups.simhash_groups(nothing).count()


@pytest.mark.parametrize("distance", [0, 1, 2])
def test_links_join_all_that_are_close(spark, distance):
    rng, prints = random.Random(distance), {0, 2**64 - 1}
    while len(prints) < 150:
        start = rng.choice([*prints, rng.getrandbits(64)])
        prints.add(start ^ 1 << rng.randrange(64) ^ (1 << rng.randrange(64)) * rng.randrange(2))
    prints = dict(enumerate(sorted(prints, key=lambda p: hash(p) % 1009)))
    group = dict.fromkeys(prints)
    for i in prints:
        todo = [i] if group[i] is None else []
        while todo:
            a = todo.pop()
            group[a] = i
            todo += [b for b in prints if group[b] is None and (prints[a] ^ prints[b]).bit_count() <= distance]
    nodes = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in prints.items()], "node long, simhash long")
    found = dict(simhash_groups.connected_components(simhash_groups.hamming_links(nodes, distance)).collect())
    assert {i: found.get(i, i) for i in prints} == group


def test_byte_pairs_equal_the_library_and_round_trip(documents, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS)
    with open(path, "rb") as file:
        raw = file.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    for r in byte_pairs.encode_texts(documents.select("text", F.coalesce("text", F.lit("")).alias("doc_id")), path).collect():
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r.doc_id) and r.decoded.decode() == r.doc_id
    odd = "ab  \t\n\u001c\u0085 's1²٣éß中😀.,-"
    rng = random.Random(1)
    texts = ["".join(rng.choices(odd, k=rng.randrange(50))) for _ in range(500)] + ["中" * 400, "thequick" * 90, "\n" * 300]
    assert [np.frombuffer(i, "<u4").tolist() for i in byte_pairs.BytePairs(raw).encode(texts)] == library.encode_ordinary_batch(texts)
    assert not byte_pairs.encode_texts(nothing, path).count()


def test_packing_places_every_token_once(documents, nothing):
    path = os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.TOKENIZER)
    library = Tokenizer.from_file(path)
    rows = sequence_packing.pack_sequences(documents, path, 256).collect()
    found, sequences = {}, {}
    for r in rows:
        found.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    want = {}
    for r in documents.collect():
        want.setdefault(r.doc_id, []).append([*library.encode(r.text or "", add_special_tokens=False).ids, 1])
    for i, texts in want.items():
        if len(texts) == 1:
            assert sum((ids for _, ids in sorted(found[i])), []) == texts[0]
    for pieces in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(pieces)])]
        assert [o for o, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 256 and ends[-1].bit_count() == 1
    assert not sequence_packing.pack_sequences(nothing, path).count()


def test_packing_cuts_only_what_fits_nowhere():
    lengths = [1500] * 200 + [480] * 1000
    room, cuts = {}, 0
    pieces = list(sequence_packing.pack(lengths, 2048))
    for _, _, n, s, offset in pieces:
        room[s] = max(room.get(s, 0), offset + n)
    for document, start, n, s, _ in pieces:
        if start == 0 and n < lengths[document]:
            cuts += 1
            assert max(room.values()) < lengths[document]
        room[s] -= n
    # 180 sequences take four short documents each, 200 take one beside a long one, and the shorter ones at the end take three.
    assert cuts == 1000 - 180 * 4 - 200 - 3


def test_plain_words_are_encoded_as_by_the_library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], sequence_packing.TOKENIZER)
    with open(path, encoding="utf-8") as file:
        encoder = sequence_packing.WordEncoder(file.read())
    rng, odd = random.Random(2), "aZéÉß'sSt re1²×÷µΣσİ中́-!#\t\n \u001c_.\"’"
    texts = ["".join(rng.choices(odd, k=rng.randrange(40))) for _ in range(1000)] + ["a" * 300]
    want = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert [np.frombuffer(i, "<u4").tolist() for i in encoder.encode([t.encode() for t in texts])] == want


def test_languages_of_held_out_documents(spark, tiny, nothing):
    documents = spark.read.parquet(f"{tiny}/documents.parquet")
    found = language_profiles.document_languages(spark, tiny).join(documents, "doc_id").filter("held_out")
    assert found.filter("lang_pred = lang").count() >= 0.95 * found.count() > 0
    profiles = language_profiles.learn_profiles(documents)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "the and of"), (5, "中文")], "doc_id int, text string")
    rows = {r.doc_id: r for r in language_profiles.identify(odd, profiles).collect()}
    assert [rows[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and rows[4].lang_pred == "en"
    assert rows[4].score > 0.4 > 0.1 > rows[5].score
    unlabelled = language_profiles.learn_profiles(nothing.withColumn("lang", F.lit("en")))
    assert {r.lang_pred for r in language_profiles.identify(odd, unlabelled).collect()} == {"und"}


def test_markov_scores(spark, documents, nothing):
    split = documents.withColumn("held_out", F.coalesce(F.col("doc_id") % 3 == 0, F.lit(False)))
    counts = Counter(w for r in split.collect() if not r.held_out for w in [*(r.text or "").lower().split(), None])
    each = np.log10(counts.total() + len(counts) + 1)
    want = [(r.doc_id, len(w), sum(t in counts for t in w), round(sum(np.log10(counts[t] + 1) - each for t in w), 6)) for r in split.collect() for w in [[*(r.text or "").lower().split(), None]]]
    found = hidden_markov.score_documents(split, states=2, rounds=1, frequent=50).collect()
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in found) == Counter(want)
    assert all(r.score < 0 and r.train_tokens == counts.total() for r in found)
    assert not hidden_markov.score_documents(nothing.withColumn("held_out", F.lit(False)), 2, 1).count()


def test_rare_words_have_states_of_their_own(spark):
    # Invented texts on two subjects; "onexx" and "twoxx" are equally rare, end alike, and each belongs to one subject.
    texts = [f"{' '.join(random.Random(i).choices(words, k=12))} {rare} {words[0]}" for i in range(60) for words, rare in ((["a", "b", "c"], "onexx"), (["d", "e", "f"], "twoxx"))]
    rows = [(i, t, False) for i, t in enumerate(texts)] + [(-1, "a b c onexx a b", True), (-2, "a b c twoxx a b", True)]
    found = hidden_markov.score_documents(spark.createDataFrame(rows, "doc_id int, text string, held_out boolean"), states=2, frequent=6)
    score = {r.doc_id: r.score for r in found.filter("held_out").collect()}
    assert score[-1] > score[-2] + 0.5


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(3)
    share = lambda *shape: (x := rng.random(shape)) / x.sum(axis=-1, keepdims=True)
    model = hidden_markov.Model(share(2), share(2, 2), share(2, 3).T)
    text = np.array([0, 2, 1, 1, 0])
    total = sum(
        np.prod([model.start[p[0]], *(model.move[a, b] for a, b in zip(p, p[1:], strict=False)), *(model.emit[x, s] for x, s in zip(text, p, strict=True))])
        for p in np.ndindex(*[2] * 5)
    )
    assert np.allclose(hidden_markov.log_likelihoods(model, [text, text[:1]]), [np.log10(total), np.log10(model.start @ model.emit[0])])
    starts, moves, emits = hidden_markov.expected_counts(model, [text, text[:2]])
    assert np.allclose([starts.sum(), moves.sum(), emits.sum()], [2, 5, 7]) and np.allclose(emits.sum(axis=1), [3, 2, 2])


def test_phrase_fingerprints(spark):
    assert phrase_fingerprints.phrase_ends(b"aababcb") == [1, 3, 6, 7]
    a, b = _passage(8, 600), _passage(9, 600)
    rows = [(a, a), (a, a[:3000] + b[:500]), (a, "中" * 900), ("", None), ("a", "")]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, a string, b string")
    prints = phrase_fingerprints.fingerprints(df, left="a", right="b")
    near = [r.n for r in prints.select("i", phrase_fingerprints.likeness("left", "right").alias("n")).orderBy("i").collect()]
    assert near[0] == near[3] == 1.0 and near[2] == near[4] == 0.0 and 0.4 < near[1] < 1


def test_personal_data_spans():
    # Invented values; the card and account numbers are public test numbers.
    cases = {
        "mail a.b@c.example. x@y": "a.b@c.example",
        "1.2.3.4.5 256.1.1.1": "1.2.3.4",
        "pay 4111-1111 1111 1111 now": "4111-1111 1111 1111",
        "call +1 (212) 555-0100.": "+1 (212) 555-0100",
        "see ftp://kim:pass@host/x": "kim:pass",
        "IBAN: GB82 WEST 1234 5698 7654 32.": "GB82 WEST 1234 5698 7654 32",
        "IBAN DE89370400440532013000 for payment": "DE89370400440532013000",
        "iban de89 3704 0044 0532 0130 00 by 1 May": "de89 3704 0044 0532 0130 00",
        'api_key = "abcdef123"': "abcdef123",
        "iban GB83WEST12345698765432, 12:30, 4111111111111112": None,
    }
    for text, value in cases.items():
        assert [text[a:b] for a, _, b in personal_data.find_spans(text)] == ([value] if value else []), text
    assert personal_data.masked("to a@b.example, 1.2.3.4") == "to [EMAIL], [IP]" and personal_data.masked(None) is None


def test_personal_data_columns(documents, nothing):
    found = personal_data.mask_personal_data(documents)
    assert found.columns == documents.columns and _rows(found) == _rows(documents)
    assert personal_data.personal_spans(documents).filter("size(spans) > 0").count() == 0 == personal_data.personal_spans(nothing).count()


def test_captures_meet_the_lists_of_their_day(spark):
    day = lambda n: f"2025-01-{n:02d}"
    changes = [("http://Bad.example/", "add", 5), ("bad.example", "add", 6), ("bad.example", "remove", 9), ("bad.example", "add", 12), ("ok.example/ads", "add", 1), ("x.example", "remove", 2), ("same.example", "add", 3), ("same.example", "remove", 3), (None, "add", 1)]
    changes = spark.createDataFrame([(e, "ads", a, day(n)) for e, a, n in changes], "entry string, list_name string, action string, changed_at string")
    captures = [("https://www.BAD.example:443/a?b", 4, 0), ("https://www.bad.example/a", 5, 1), ("http://bad.example", 9, 0), ("http://bad.example", 20, 1), ("http://ok.example/ads/1#x", 2, 1), ("http://ok.example/adsense", 2, 0), ("http://notbad.example", 6, 0), ("http://same.example", 4, 0), (None, 4, 0), ("", 4, 0)]
    rows = spark.createDataFrame([(i, u, day(n)) for i, (u, n, _) in enumerate(captures)], "capture_id int, url string, fetched_at string")
    kind = lambda df, c: df.withColumn(c, F.col(c).cast("timestamp"))
    found = url_lists.listed_captures(kind(rows, "fetched_at"), kind(changes, "changed_at"))
    assert [r.listed for r in found.orderBy("capture_id").collect()] == [bool(want) for *_, want in captures]
    again = spark.createDataFrame([(None, "http://bad.example", day(5)), (1, "http://bad.example", day(5)), (1, "http://bad.example", day(20)), (1, "http://bad.example", day(2))], rows.schema)
    found = url_lists.listed_captures(kind(again, "fetched_at"), kind(changes, "changed_at"))
    assert Counter((r.capture_id, r.listed) for r in found.collect()) == {(None, True): 1, (1, True): 2, (1, False): 1}


def test_pipeline_stages(spark, documents):
    import corpus_pipeline

    docs = documents.withColumns({"lang": F.lit("en"), "__score": F.lit(1), "n_chars": F.length("text")})
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, "")
        if name != "packing":
            assert kept.columns == docs.columns
            docs = spark.createDataFrame(kept.collect(), docs.schema)
    texts = [r.text for r in docs.collect()]
    assert len(texts) == len(set(texts)) and {"one", "no id", TEXTS[13]} <= set(texts)
    assert len({TEXTS[6], TEXTS[8]} & set(texts)) >= 1
    assert kept.count() >= len(texts)
