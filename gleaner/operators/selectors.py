"""Many element selectors matched in one walk over each page.

A selector is a path of steps such as ``section.staff div.row > h3``: tag, classes and ``[attribute=value]``, with a
blank for "anywhere below" and ``>`` for "directly below". All selectors share one index by their first step's class,
attribute or tag, and a selector whose first steps matched waits at the elements below. An element is therefore only
compared with selectors that can match it, however many there are.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleaner.operators.dom import TEXT, _TreeBuilder

STEP = re.compile(r"^([\w-]*)((?:\.[\w-]+)*)(?:\[([\w-]+)=([^\]]*)\])?$")
MATCHES = "page_id long, node_id int, selector string"


class Step:
    """One element of a path: its tag, classes and attribute, and whether it stands directly below the one before."""

    def __init__(self, written: str, direct: bool) -> None:
        parts = STEP.match(written)
        if not parts or not written:
            raise ValueError(f"not a selector step: {written!r}")
        self.tag, self.classes = parts[1], set(parts[2].split(".")[1:])
        self.attribute, self.value, self.direct = parts[3], parts[4], direct
        self.key = min(self.classes, default=parts[3] or self.tag)

    def fits(self, tag: str, classes: set[str], attributes: dict[str, str]) -> bool:
        return (not self.tag or self.tag == tag) and self.classes <= classes and (not self.attribute or attributes.get(self.attribute) == self.value)


class SelectorIndex:
    def __init__(self, selectors: dict[str, str]) -> None:
        self.paths: dict[str, list[Step]] = {}
        self.first: dict[str, list[str]] = defaultdict(list)
        for name, written in selectors.items():
            words = written.replace(">", " > ").split()
            self.paths[name] = [Step(word, i > 0 and words[i - 1] == ">") for i, word in enumerate(words) if word != ">"]
            self.first[self.paths[name][0].key].append(name)

    @property
    def attributes(self) -> list[str]:
        """The attributes that the selectors ask for."""
        return sorted({"class", *(step.attribute for path in self.paths.values() for step in path if step.attribute)})

    def match(self, elements: Iterable[tuple[int, int, str, dict[str, str]]]) -> Iterator[tuple[int, str]]:
        """Matches of a page's elements (id, parent's id, tag, attributes), given in document order."""
        below: dict[int, set[tuple[str, int, int]]] = {}  # by element: selector, next step, element that matched last
        for node, parent, tag, attributes in elements:
            classes = set(attributes.get("class", "").split())
            waiting = below.get(parent, set())
            starting = [(name, 0, -1) for key in {tag, *classes, *attributes} for name in self.first.get(key, ())]
            if not waiting and not starting:
                continue
            reached = set()
            for name, step, above in [*waiting, *starting]:
                wanted = self.paths[name][step]
                if (not wanted.direct or above == parent) and wanted.fits(tag, classes, attributes):
                    if step + 1 == len(self.paths[name]):
                        reached.add((name, -1, node))
                    else:
                        reached.add((name, step + 1, node))
            for name in sorted({name for name, step, _ in reached if step < 0}):
                yield node, name
            open_here = {r for r in reached if r[1] > 0}
            # Elements without a match of their own share their parent's set.
            below[node] = waiting | open_here if open_here else waiting

    def matches_page(self, page: _TreeBuilder) -> bool:
        """Whether any element of a parsed page matches a selector."""
        nodes = zip(range(len(page.tags)), page.parents, page.tags, page.attrs)
        elements = ((node, parent, tag, dict(attributes)) for node, parent, tag, attributes in nodes if attributes is not None)
        return next(self.match(elements), None) is not None


def match_selectors(nodes: DataFrame, selectors: dict[str, str]) -> DataFrame:
    """Every element that a selector matches: ``page_id``, ``node_id``, ``selector`` (its name)."""
    index = SelectorIndex(selectors)
    asked = index.attributes

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            pages, ids, parents, tags, *values = [column.to_pylist() for column in batch.columns]
            attributes = ({name: v for name, v in zip(asked, found, strict=True) if v is not None} for found in zip(*values, strict=True))
            yield from zip(pages, ids, parents, tags, attributes, strict=True)

    def match(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Pages arrive whole and one after the other, but a batch may end within one.
        found = ((page, *hit) for page, elements in groupby(read(batches), key=itemgetter(0)) for hit in index.match(e[1:] for e in elements))
        while rows := list(islice(found, 10_000)):
            pages, ids, names = zip(*rows, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(pages, pa.int64()), pa.array(ids, pa.int32()), pa.array(names, pa.string())], ["page_id", "node_id", "selector"])

    values = [F.col("attrs")[name].alias(f"value_{i}") for i, name in enumerate(asked)]
    elements = nodes.where(F.col("tag") != TEXT).select("page_id", "node_id", "parent_id", "tag", *values)
    return elements.repartition("page_id").sortWithinPartitions("page_id", "node_id").mapInArrow(match, MATCHES)
