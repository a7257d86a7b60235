"""Filter audit, secret scan and importance resampling, compared with brute force on small, odd rows."""

from __future__ import annotations

import base64
import hashlib
import json
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from scrubframe.llm import filter_audit, importance_resampling, secret_scan, words

#: Invented texts: long and short, shouted, repetitive, with signs, NULL, empty, and several of them more than once.
PIECES = ["plain " * 9, "Zoë ran, 3 dogs sat\n", "LOUD NOISE ", "a$b ", "\n\n", "x" * 70 + " ", "naïve-word it's\r\n", "中文 字 ", "one two three four\nfive "]


def _texts(seed, n):
    rng = random.Random(seed)
    new = ["".join(rng.choices(PIECES, k=rng.randrange(12))) + (" ".join(f"w{rng.randrange(300)}" for _ in range(rng.randrange(120)))) for _ in range(n)]
    return [*new, *rng.choices(new, k=n // 2), None, "", " \n ", "one", "one two"]


@pytest.fixture(scope="module")
def rows():
    texts = _texts(5, 120)
    rng = random.Random(6)
    found = [(i, t, rng.choice(["a", "b", "", None])) for i, t in enumerate(rng.sample(texts, len(texts)))]
    return [*found, found[3], (None, texts[0], "a"), (None, "no id", "c")]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame([(i, t, s, 7) for i, t, s in rows], "doc_id long, text string, source string, failed int").repartition(4)


def _failed(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    capitals = len(re.findall("[A-Z]", text))
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * capitals > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}


def test_filters_in_every_order(spark, rows, documents):
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 100, 3)] + [(3, None, 1), (3, 1, 0), (None, 1, 1)]
    marks = {i: (any(q == 1 for j, q, _ in labels if j == i), any(t == 1 for j, _, t in labels if j == i)) for i in range(1000)}
    first = {}
    for i, t, _ in rows:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    judged = [(s or "", _failed(t or "") | {"E": i is not None and first[t or ""] < i}, *marks.get(i, (False, False))) for i, t, s in rows]
    want, removed_in_all = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for part in {p for p, *_ in judged}:
            left = [r for r in judged if r[0] == part]
            gone = []
            for step, letter in enumerate(order, 1):
                out = [r for r in left if r[1][letter]]
                redundant = sum(r[1][letter] for r in gone)
                left, gone = [r for r in left if not r[1][letter]], gone + out
                alone = sum(r[1][letter] and sum(r[1].values()) == 1 for r in judged if r[0] == part)
                want[part, order, step] = (len(left), len(out), redundant, alone, sum(r[2] for r in out), sum(r[3] for r in out))
                removed_in_all[part, letter] += len(out)
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = filter_audit.audit_orders(filter_audit.failure_cells(documents, table)).collect()
    assert len(found) == len(want) == 4 * 600
    for r in found:
        key = (r.part, r.filter_order, r.step)
        assert (*want[key], removed_in_all[r.part, r.filter_order[r.step - 1]]) == tuple(r)[3:], key
    assert not filter_audit.audit_orders(filter_audit.failure_cells(documents.limit(0), table)).count()


def _der(tag, *parts):
    body = b"".join(parts)
    size = bytes([len(body)]) if len(body) < 128 else bytes([0x80 + (n := (len(body).bit_length() + 7) // 8)]) + len(body).to_bytes(n, "big")
    return bytes([tag]) + size + body


def _ssh(data):
    return len(data).to_bytes(4, "big") + data


def _url64(data):
    return base64.urlsafe_b64encode(data).rstrip(b"=").decode()


def _made_up_keys():
    """Keys with the structure of real ones around random bytes, made up for the test."""
    noise = random.Random(9).randbytes
    integer = lambda n: _der(2, b"\x01" + noise(n))
    rsa = _der(0x30, _der(2, b"\0"), *(integer(n) for n in (128, 3, 128, 64, 64, 64, 64, 64)))
    held = _der(0x30, _der(2, b"\0"), _der(0x30, _der(6, b"\x2b\x65\x70")), _der(4, _der(4, noise(32))))
    curve = _der(0x30, _der(2, b"\x01"), _der(4, noise(32)), _der(0xA0, _der(6, b"\x2b\x81\x04")))
    locked = _der(0x30, _der(0x30, _der(6, b"\x2a\x03"), _der(0x30)), _der(4, noise(300)))
    ssh = b"openssh-key-v1\0" + _ssh(b"none") + _ssh(b"none") + _ssh(b"") + (1).to_bytes(4, "big") + _ssh(noise(50)) + _ssh(noise(150))
    return [rsa, held, curve, locked, ssh]


def test_keys_are_confirmed_by_their_structure():
    for key in _made_up_keys():
        plain = base64.b64encode(key).decode()
        lines = re.findall(".{1,64}", plain)
        pem = "-----BEGIN PRIVATE KEY-----\n" + "\n".join(lines) + "\n-----END PRIVATE KEY-----"
        forms = [plain, "\n".join(lines), "\\n".join(lines), base64.b64encode(pem.encode()).decode(), key.hex(), key.hex().upper()]
        for form in forms:
            for text in (f"é key\n{form}\nand words after it", form, f'"-----\\n{form}"'):
                assert [text[a:b] for a, k, b in secret_scan.find_secrets(text) if secret_scan.KINDS[k] == "key"] == [form]
        broken = bytearray(key)
        broken[17 if key[0] != 0x30 else 1] ^= 0x55
        for wrong in (bytes(broken), key[:-8]):
            assert not [k for _, k, _ in secret_scan.find_secrets(base64.b64encode(wrong).decode() + ".") if k == 3]


def test_signed_tokens_are_parsed():
    token = lambda header, claims, size: ".".join((_url64(json.dumps(header).encode()), _url64(json.dumps(claims).encode()), _url64(b"\1" * size)))
    good = [token({"alg": "HS256"}, {"sub": 1}, 32), token({"typ": "JWT", "alg": "RS512"}, {}, 256)]
    bad = [token({"alg": "HS256"}, {}, 31), token({"typ": "JWT"}, {}, 32), token({"alg": "HS256"}, [1, 2], 32), token({"alg": "none"}, {}, 9), "eyJhbGciOiJIUzI1NiJ9x.e30.AAAA"]
    for text in good + bad:
        assert [(a, b) for a, k, b in secret_scan.find_secrets(f"ñ {text} x") if k == 4] == [(2, 2 + len(text))] * (text in good), text


def test_plain_kinds_equal_the_patterns(spark):
    # Values are random and made up for the test.
    pieces = ["password", "Token", "apiKEY", "api_key", "ſecret", "secret", '"', "'", " ", "=", ":", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "x", "é", "deadbeef", "\n", "-"]
    rng = random.Random(4)
    texts = ["".join(rng.choices(pieces, k=rng.randrange(25))) for _ in range(3000)]
    patterns = [
        (r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 12),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
        (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
    ]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, None), (1, texts[1])]
    want = [(i, sorted((m.start(), k, m.end()) for k, (p, fits) in enumerate(patterns) for m in re.finditer(p, t or "") if fits(m))) for i, t in rows]
    found = secret_scan.secret_spans(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    got = [(r.doc_id, [(s.start, secret_scan.KINDS.index(s.kind), s.end) for s in r.spans if s.kind in secret_scan.BASE_KINDS]) for r in found]
    assert Counter(map(repr, got)) == Counter(map(repr, want)) and sum(len(s) for _, s in want) > 500


def _grams(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_draw_towards_a_target(spark, rows, documents):
    target = [(1, "w1 w2 w3 one two\nthree"), (2, None), (3, "Five, FIVE; w7\n" * 3)]
    bucket = lambda g: zlib.crc32(g.encode()) % 10_000
    corpus = Counter(bucket(g) for _, t, _ in rows for g in _grams(t)[1])
    wanted = Counter(bucket(g) for _, t in target for g in _grams(t)[1])
    size, goal = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * size / ((corpus[b] + 1) * goal)))
    judged = []
    for i, t, _ in rows:
        words, grams = _grams(t)
        weight = sum(map(gain, map(bucket, grams)))
        h = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        judged.append((i, len(grams), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words) >= 20))
    order = sorted((r for r in judged if r[4]), key=lambda r: (-r[3], -1 if r[0] is None else r[0]))
    drawn = order[: 20 * len(order) // 100]
    want = [(*r[:4], n) for n, r in enumerate(drawn, 1)] + [(*r[:4], None) for r in [*order[len(drawn) :], *(r for r in judged if not r[4])]]
    found = importance_resampling.resample(documents, spark.createDataFrame(target, "item_id int, text string"), percent=20)
    assert Counter(map(tuple, found.collect())) == Counter(want) and len(drawn) > 10
    assert not importance_resampling.resample(documents.limit(0), documents.limit(0)).count()


def test_checksums_of_words_and_runs():
    text = "a bb " + "y" * 200 + " é" + "z" * 47 + " q" + "中" * 30
    split = importance_resampling._split(pa.array([text, "", "b a"]))
    raw = [bytes(split.data[a:b]) for a, b in zip(split.starts, split.ends, strict=True)]
    assert importance_resampling.word_checksums(split.data, split.starts, split.ends).tolist() == [zlib.crc32(w) for w in raw]
    for n, (at, buckets) in enumerate(importance_resampling.features(split), 1):
        assert buckets.tolist() == [zlib.crc32(b" ".join(raw[i : i + n])) % importance_resampling.BUCKETS for i in at]
    assert np.diff(split.first).tolist() == [5, 0, 2]


def test_cache_keeps_what_is_in_use():
    cache, learned = words.RecentlyUsed(50 * words.ENTRY_BYTES), Counter()
    for turn in range(200):
        keys = {"often", "again", f"once{turn}"}
        new = cache.missing(keys)
        learned.update(new)
        cache.update((k, k.encode()) for k in new)
        assert all(cache[k] == k.encode() for k in keys)
    assert learned.total() == 202 and len(cache.new) + len(cache.old) < 110
