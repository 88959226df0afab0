"""Line templates, near duplicates, mixing and sharding against brute force on small tables with odd rows."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from gleaner.llm import jaccard, mixing, shards, templates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LICENCE = "Printed on 3 May 2021 for reader 17 of the town library"


def test_recurring_lines_go_but_one(documents, prose):
    a, b, c = (prose(i, 40) for i in range(3))
    other_day = LICENCE.replace("3 May", "28 May").replace("17", "4")
    rows = [(1, f"{a}\n{LICENCE}"), (2, f"{other_day}\n{b}"), (3, f"{c}\n\n{LICENCE}\nyes"), (4, "yes"), (5, None), (6, ""), (None, LICENCE)]
    found = {r.doc_id: (r.text, r.dropped_lines) for r in templates.drop_recurring_lines(documents(rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: (b, 1), 3: (f"{c}\n\nyes", 1), 4: ("yes", 0), 5: (None, 0), 6: ("", 0), None: ("", 1)}


def test_short_lines_go_when_many_documents_have_them(documents, prose):
    rows = [(i, f"{prose(i, 20)}\nAll rights reserved.\n\n" + ("Thank you." if i < 2 else "The end")) for i in range(6)]
    rows[5] = (5, prose(5, 20))
    found = {r.doc_id: r.text for r in templates.drop_recurring_lines(documents(rows)).collect()}
    assert found == {i: text if i in (0, 5) else text.replace("All rights reserved.\n", "") for i, text in rows}


def test_long_lines_with_a_different_half_share_a_template(documents, prose):
    start, end, other = prose(1, 12), prose(2, 12), prose(3, 12)
    rows = [(1, f"{start} {end}"), (2, f"{start} {other}"), (3, f"{prose(4, 12)} {prose(5, 12)}")]
    found = {r.doc_id: (r.text, r.dropped_lines) for r in templates.drop_recurring_lines(documents(rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: (other, 1), 3: (rows[2][1], 0)}


def test_passages_inside_longer_lines_go(documents, prose):
    passage = f"{prose(1, 25)}. {prose(2, 9)}. Oh. {prose(3, 12)}."
    a, b, c, d = (prose(i, 7 + i) + "." for i in range(4, 8))
    rows = [(1, f"{a} {passage} {b}\n{c}"), (2, f"Dr. {c[:-1]} Dr. {d} {passage}\nlast"), (3, f"{passage}\n{b[:-1]} x. {d[:-1]} y.")]
    found = {r.doc_id: (r.text, r.dropped_lines) for r in templates.drop_recurring_lines(documents(rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: (f"Dr. {c[:-1]} Dr. {d} \nlast", 1), 3: (rows[2][1].split("\n")[1], 1)}


def test_columns_with_clashing_names_are_kept(documents, prose):
    rows = [(1, f"{prose(1, 9)}\n{LICENCE}"), (2, f"{LICENCE}\n{prose(2, 9)}")]
    table = documents(rows).withColumnsRenamed({"lang": "_lines", "source": "_pieces", "n_chars": "row"})
    found = {r.doc_id: r for r in templates.drop_recurring_lines(table).collect()}
    assert found[2].text == prose(2, 9) and found[2].row == len(rows[1][1])
    assert list(found[1].asDict()) == [*table.columns, "dropped_lines"]


def test_different_texts_with_one_id_are_told_apart(documents, prose):
    a, b = prose(1, 60), prose(2, 60)
    rows = [(1, a), (5, b), (5, f"{a} end"), (7, b), (7, ""), (8, None), (None, f"{b} end"), (5, b)]
    found = [(r.doc_id, r.text) for r in jaccard.keep_one_of_each(documents(rows)).collect()]
    assert sorted(found, key=str) == sorted([(1, a), (5, b), (7, ""), (8, None)], key=str)


def brute_components(rows, width, percent):
    sets, parent = [], list(range(len(rows)))
    for _, text in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append(set(zip(*[words[i:] for i in range(width)], strict=False)) if len(words) >= width else {tuple(words)} - {()})

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[root(i)] = root(j)
    groups = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        groups[root(i)].append(doc_id)
    return sorted((doc_id, len(sets[i]), min(groups[root(i)])) for i, (doc_id, _) in enumerate(rows))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(documents, prose, width, percent):
    rows = []
    for group in range(6):
        words = prose(group, 60 + 40 * group).split()
        for copy in range(12):
            changed = list(words)
            for k in range(copy // 2):
                changed[(7 * copy + 23 * k) % len(words)] = f"new{copy}-{k}"
            rows.append((1000 - 12 * group - copy, " ".join(changed)))
    passage = prose(77, 30)
    rows += [(2000 + i, f"{passage} {prose(100 + i, 30)}") for i in range(20)]
    rows += [(1, "Same Words"), (2, "same\twords"), (3, ""), (4, None), (5, "  \n"), (6, "one"), (7, "z" * 50_000)]
    found = jaccard.link_near_duplicates(documents(rows), width, percent)
    assert sorted(map(tuple, found.collect())) == brute_components(rows, width, percent)


def test_edited_copies_link_when_all_rows_are_repeated(documents, prose):
    rows = []
    for pair in range(40):
        words = prose(pair, 70).split()
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join([*words[:30], "edited", *words[31:]]))]
    found = jaccard.link_near_duplicates(documents(rows * 2))
    assert sorted(map(tuple, found.collect())) == brute_components(rows * 2, 5, 80)


def test_one_of_each_group_stays(documents, prose):
    a, b = prose(1, 50), prose(2, 50)
    rows = [(3, a), (2, a), (2, a), (9, b), (9, b), (4, None), (5, None)]
    assert sorted(r.doc_id for r in jaccard.keep_one_of_each(documents(rows)).collect()) == [2, 4, 5, 9]
    assert jaccard.keep_one_of_each(documents([])).count() == 0


def test_mixture_meets_its_targets(documents, prose):
    sizes = {"a": 900, "b": 300, "c": 60, None: 500}
    rows = [(i * 10 + k, prose(i * 100 + k, n // 10), None, s) for i, (s, n) in enumerate(sizes.items()) for k in range(10)]
    rows += [(900, None, None, "a"), (901, "", None, "empty")]
    found = mixing.mixture_by_document(documents(rows)).collect()
    assert len(found) == len(rows)
    taken, target = Counter(), {}
    for r in found:
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
        assert r.taken <= 3 * r.size
        assert all(0 <= p <= 1 for p in r.positions)
    assert sum(target.values()) == pytest.approx(1760)
    # Weights by source: a 1, b 2, c 3, "empty" 1, null 2; c and "empty" can't take their share.
    assert target[60] == 180 and target[0] == 0
    assert target[300] / 2 == pytest.approx(target[900]) == pytest.approx(target[500] / 2)
    assert all(abs(taken[s] - target[s]) <= 45 for s in target)
    assert found == mixing.mixture_by_document(documents(rows[::-1])).collect()


def test_weights_change_when_documents_are_read(documents, prose):
    rows = [(i, prose(i, 10), None, "abc"[i % 3]) for i in range(300)]
    found = mixing.mixture_by_document(documents(rows)).collect()
    early = {s: [p < 0.5 for r in found if "abc"[r.doc_id % 3] == s for p in r.positions] for s in "abc"}
    share = {s: sum(e) / len(e) for s, e in early.items()}
    assert share["a"] > 0.6 > share["b"] > 0.45 > share["c"]
    order = [r.doc_id for r in mixing.mix_documents(documents(rows)).collect()]
    assert Counter(order) == {r.doc_id: len(r.positions) for r in found if r.positions}
    assert mixing.mix_documents(documents([])).count() == 0


def test_shards_hold_the_mixture(documents, prose):
    rows = [(i, prose(i, 3), None, "big" if i % 3 else None if i % 2 else "small") for i in range(400)] + [(7, prose(7, 3), None, "big"), (8, None)]
    found = shards.shard_documents(documents(rows), 40).collect()
    by_shard = defaultdict(list)
    for r in found:
        by_shard[r.shard].append(r)
    assert sorted(by_shard) == list(range(40)) and {len(v) for v in by_shard.values()} == {10, 11}
    assert all(sorted(r.slot for r in v) == list(range(len(v))) for v in by_shard.values())
    assert all(5 <= sum(r.source == "big" for r in v) <= 9 for v in by_shard.values())
    few = shards.shard_documents(documents(rows[:3]), 40).collect()
    assert len({r.shard for r in few}) == 3 and {r.slot for r in few} == {0}
    assert shards.shard_documents(documents([]), 40).count() == 0


def test_lines_that_differ_in_one_field_share_a_template(documents, prose):
    """The names are made up for the test."""
    names = ["Anna Kent", "Peter Holm", "Maria Lund", "Jonas Berg", "Ida Falk", "Emil Dahl"]
    rows = [(i, f"{prose(i, 20)}\nPosted by {name} in the reading room") for i, name in enumerate(names)]
    found = {r.doc_id: r.text for r in templates.drop_recurring_lines(documents(rows)).collect()}
    assert found == {i: text if i == 0 else prose(i, 20) for i, text in rows}
    few = {r.doc_id: r.text for r in templates.drop_recurring_lines(documents(rows[:4])).collect()}
    assert few == dict(rows[:4])


def test_long_sentences_are_cut_in_the_middle_and_join_again(documents):
    words = [f"w{i}" for i in range(17)]
    texts = [" ".join(words), "  ".join(words[:9]) + " ", " ".join(words[:15]), 'He said: "Come here now." Then we all went home.\n\n', ""]
    found = documents([*enumerate(texts)]).select("doc_id", templates.cut_lines(F.col("text")).alias("lines")).collect()
    cut = {r.doc_id: [piece for line in r.lines for piece in line] for r in found}
    assert ["".join(cut[i]) for i in range(len(texts))] == [text + "\n" for text in texts]
    assert cut[0] == [" ".join(words[:8]) + " ", " ".join(words[8:]), "\n"]
    assert [len(cut[i]) for i in range(1, 4)] == [3, 2, 5]
