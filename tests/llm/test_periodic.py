"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from gleaner.llm import periodic


def brute_runs(words):
    """(start, length, period) of all runs by the definition."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(6, 4 * period):
                found.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted((start, stop - start, period) for (start, stop), period in found.items())


def repetitive(seed, size):
    draw = random.Random(seed)
    words = []
    while len(words) < size:
        block = [draw.choice("abc") for _ in range(draw.randint(1, 12))]
        words += block * draw.choice((1, 1, 2, 4, 5, 9))
        words = words[: len(words) - draw.randint(0, 3)]
    return words[:size]


def expected(text):
    words = (text or "").split()
    runs = brute_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return [tuple(r) for r in runs], " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_tiles_equal_brute_force():
    for seed in range(300):
        words = repetitive(seed, random.Random(seed).randint(0, 150))
        numbers = periodic.word_numbers([w.encode() for w in words])
        found = periodic.solve_tile(numbers, range(periodic.octaves_of(len(words))), whole=True)
        assert sorted((start, stop - start, period) for period, start, stop in found) == brute_runs(words), words


@pytest.mark.parametrize("tile", [1 << 16, 64])
def test_collapsed_documents(documents, tile):
    """Small tiles cut nearly every run apart."""
    rows = [(i, " ".join(repetitive(i, 30 * i))) for i in range(1, 25)]
    rows += [(30, None), (31, ""), (32, " \n"), (33, "no no no no no"), (34, "no " * 700), (35, "so  it\tgoes\n" * 5 + "on"), (None, "yes " * 6), (None, "other"), (rows[9][0], "another text " * 4), rows[9]]
    table = documents(rows).withColumnsRenamed({"lang": "period", "source": "runs"})
    found = periodic.collapse_runs(table, tile).collect()
    assert sorted((str(r.doc_id), str(r.text), [(a.start, a.length, a.period) for a in r.runs], r.collapsed) for r in found) == sorted((str(i), str(text), *expected(text)) for i, text in rows)


def test_digests_and_empty_table(documents):
    found = {r.doc_id: r for r in periodic.run_digests(documents([(1, "a b a b a b a b x x x x x x x x x"), (2, None)])).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(found[1]) == (1, 2, 8, 9, 1, 9000, sha("0,8,2\n8,9,1\n"), sha("a b x"))
    assert tuple(found[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert periodic.run_digests(documents([(1, "a")]).limit(0)).count() == 0


def test_cut_tiles_cover_long_texts():
    for n_words in (70_000, 1_000_000):
        for octaves in {tile[0] for tile in periodic.cut_tiles(n_words)}:
            ends = [(start, stop) for group, start, stop in periodic.cut_tiles(n_words) if group == octaves]
            assert ends[0][0] == 0 and ends[-1][1] == n_words
            assert all(b[0] + (5 << (octaves.stop - 1)) <= a[1] for a, b in zip(ends[:-1], ends[1:], strict=True))
    words = np.tile(np.arange(9000, dtype=np.int32), 9)
    assert periodic.solve_tile(words, range(13, 14), whole=True) == [(9000, 0, 81000)]
