"""The source audit against a plain-Python version that ranks every term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from gleaner.llm import divergence

TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")
CAPITALS = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_audit(rows, min_documents, top):
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for _, text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(CAPITALS) for t in TERM.findall(text or "")]
        langs[lang].add(source)
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        docs[lang].update(set(terms))
    found = []
    for lang, sources in langs.items():
        kept = [t for t, n in docs[lang].items() if n >= min_documents]
        share = {}
        for source in (*sources, None):
            total = sum(counts[lang, source][t] for t in kept) + 2 * len(kept)
            share[source] = {t: 1 + 10**9 * (counts[lang, source][t] + 2) // total for t in kept}

        def diverge(p, q):
            return (p - q) ** 2 // (p + q)

        for source in sources:
            p = share[source]
            pairs = [(-sum(diverge(p[t], share[other][t]) for t in kept), other.encode()) for other in sources - {source}]
            terms = [(-diverge(p[t], share[None][t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > share[None][t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                found += [(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return sorted(found)


def test_audit_equals_brute_force(documents, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_TERMS", 50)
    monkeypatch.setattr(divergence, "BAND_ROWS", 100)
    monkeypatch.setattr(divergence, "COUNTED_AT_ONCE", 150)
    draw = random.Random(5)
    words = [w + end for w in ("Été", "ab", "ABC", "b-c", "ß", "zu", "日本", "q7q") for end in ("", *map(chr, range(97, 120)))]
    rows = []
    for i in range(400):
        lang, source = draw.choice(("en", "fr", None, "")), draw.choice(("s1", "s2", "é", None))
        favourites = words[hash((len(source or ""), lang == "en")) % 50 :][:40]
        rows.append((i, " ".join(draw.choice(words if draw.random() < 0.5 else favourites) for _ in range(draw.randint(0, 60))), lang, source))
    rows += [(500, None, "en", "silent"), (501, "rare words only", "xx", "a"), (502, "", "xx", "b"), (503, "lonely", "yy", "c"), *rows[:20]]
    found = divergence.audit_sources(documents(rows), 10, 10)
    assert sorted(map(tuple, found.select("lang", "source", "part", "item", "value", "rank").collect())) == brute_audit(rows, 10, 10)


def test_empty_table(documents):
    assert divergence.audit_sources(documents([(1, "a")]).limit(0)).count() == 0


def test_skyband_keeps_what_few_others_beat():
    rng = np.random.default_rng(3)
    n, lang_n = rng.integers(1, 12, 300), rng.integers(1, 20, 300)
    terms = [f"t{i}" for i in rng.permutation(300)]
    beaten = [sum(a >= n[i] and b <= lang_n[i] and t < terms[i] for a, b, t in zip(n, lang_n, terms, strict=True)) for i in range(300)]
    for k in (1, 4, 10):
        assert sorted(divergence.skyband(n, lang_n, terms, k)) == [i for i in range(300) if beaten[i] < k]


def test_shares_are_exact_for_large_counts():
    counts, totals = np.array([7, 10**12 + 1, 5 * 10**14]), np.array([9, 3 * 10**12 + 7, 10**15])
    assert divergence.shares(counts, totals).tolist() == [1 + 10**9 * int(a) // int(b) for a, b in zip(counts, totals, strict=True)]
