"""Operators compared with plain, slow versions of themselves on random texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from scrubframe.llm import language_profiles, personal_data, phrase_fingerprints, simhash_groups, url_lists


def _grams(text):
    padded = " " + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split()) + "  "
    return Counter(g for i in range(len(padded) - 2) for n in (1, 2, 3) if (g := padded[i : i + n]) != " ") if padded.strip() else Counter()


def _code(gram):
    out = 0
    for c in gram:
        out = out << 21 | (1 if c == " " else ord(c))
    return out


def _top(counts, size):
    return sorted(counts, key=lambda g: (-counts[g], _code(g)))[:size]


def test_languages_by_out_of_place_distance(spark):
    rng, size = random.Random(1), 30
    words = {"aa": ["the", "then", "that", "a"], "bb": ["der", "die", "das", "ß"], "cc": ["que", "el", "la", "él"]}
    learned = [(lang, " ".join(rng.choices(words[lang], k=40))) for lang in words for _ in range(5)]
    texts = [" ".join(rng.choices(words[rng.choice([*words])] + ["x1", "!", "t"], k=rng.randrange(8))) for _ in range(200)]
    profiles = {lang: _top(sum((_grams(t) for known, t in learned if known == lang), Counter()), size) for lang in words}

    def nearest(text):
        top = _top(_grams(text), size)
        far = {lang: sum(abs(p.index(g) - i) if g in p else size for i, g in enumerate(top)) for lang, p in profiles.items()}
        best = min(far, key=lambda lang: (far[lang], lang))
        return (best, round(1 - far[best] / (size * len(top)), 9)) if top else ("und", 0.0)

    known = language_profiles.learn_profiles(spark.createDataFrame(learned, "lang string, text string"), size)
    found = language_profiles.identify(spark.createDataFrame([*enumerate(texts)], "i int, text string"), known, size=size)
    assert {r.i: (r.lang_pred, round(r.score, 9)) for r in found.collect()} == {i: nearest(t) for i, t in enumerate(texts)}


def test_personal_data_equals_the_patterns():
    luhn = lambda digits: sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0
    digits = lambda text: re.sub("[^0-9]", "", text)
    patterns = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    ]
    pieces = ["1", "0", "25", "4111", "1111 1111", " ", "-", ".", "+", "(", ")", "@", "a", "b.c", "é", "%", "192.168.", "4111111111111111"]
    rng, seen = random.Random(2), Counter()
    for _ in range(60_000):
        text = "".join(rng.choices(pieces, k=rng.randrange(14)))
        want = sorted((m.start(), k, m.end()) for k, (p, fits) in enumerate(patterns) for m in re.finditer(p, text) if fits(m[0]))
        assert [s for s in personal_data.find_spans(text) if s[1] < 4] == want, text
        seen.update(k for _, k, _ in want)
    assert min(seen[k] for k in range(4)) > 200


def test_phrases_are_the_shortest_new_ones():
    rng = random.Random(3)
    for _ in range(300):
        data = bytes(rng.choices(b"abc", k=rng.randrange(60)))
        known, at, ends = set(), 0, []
        for end in range(1, len(data) + 1):
            if data[at:end] not in known:
                known.add(data[at:end])
                ends.append(end)
                at = end
        assert phrase_fingerprints.phrase_ends(data) == ends


def test_long_unrelated_texts_do_not_agree():
    noise = np.random.default_rng(4)
    a, b = (phrase_fingerprints.fingerprint(noise.integers(first, first + 128, 2_000_000, np.uint8).tobytes()) for first in (0, 128))
    assert not [i for i in range(0, len(a), 4) if a[i : i + 4] == b[i : i + 4]]
    assert len(a) == 256 and phrase_fingerprints.fingerprint(b"") == "f" * 256


def test_near_copies_share_the_smallest_id(spark):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(99)}" for _ in range(300)] for _ in range(8)]
    texts = []
    for _ in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(300)] = "new"
        texts.append(" ".join(words))
    rows = [(i, t) for i, t in zip(rng.sample(range(1000), 123), [*texts, None, "", " "], strict=True)]
    prints = {i: simhash_groups.fingerprint((t or "").encode(), 3) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        least = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
        changed, group = least != group, least
    found = simhash_groups.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == group and 3 < len(set(group.values())) < 123


def test_captures_against_every_change(spark):
    rng, hosts = random.Random(6), ["a.example", "b.a.example", "c.example"]
    entries = [*hosts, "a.example/x", "c.example/x/y", "example"]
    changes = [(rng.choice(entries), rng.choice(["ads", "spam"]), rng.choice(["add", "remove"]), rng.randrange(40)) for _ in range(60)]
    captures = [(i, f"http://{rng.choice(hosts)}/{rng.choice(['', 'x', 'x/y', 'xy'])}", rng.randrange(45)) for i in range(300)]

    def active(url, day):
        key = url.removeprefix("http://").rstrip("/")
        out = []
        for entry, name in {(e, n) for e, n, _, _ in changes}:
            before = [(d, a == "remove") for e, n, a, d in changes if (e, n) == (entry, name) and d <= day]
            host = key.split("/")[0]
            covers = host == entry or host.endswith("." + entry) or (key + "/").startswith(entry + "/")
            if before and not max(before)[1] and covers:
                out.append(f"{name}: {entry}")
        return sorted(out)

    at = lambda df, c: df.withColumn(c, F.timestamp_seconds(F.col(c) * 86400))
    found = url_lists.listed_captures(
        at(spark.createDataFrame(captures, "capture_id int, url string, fetched_at long"), "fetched_at"),
        at(spark.createDataFrame(changes, "entry string, list_name string, action string, changed_at long"), "changed_at"),
    )
    assert {r.capture_id: r.entries for r in found.collect()} == {i: active(u, d) for i, u, d in captures}
