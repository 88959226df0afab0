"""Selecting nodes by a chain of steps, the relational form of a CSS selector.

A selection is a list of steps, given as data (no selector text is parsed).
Each step filters element rows by tag, id, class tokens, attribute tests and
negations, and relates them to the matches of the previous step by an axis:

* ``descendant``: below a previous match (explode ``ancestors`` and join on
  ``(page_id, ancestor)``);
* ``child``: directly below it (join on ``parent_id``);
* ``next_sibling``: the element right after it under the same parent (join on
  ``parent_id`` and the element position among the parent's elements).

``nth`` keeps the n-th match (1-based, document order) of the step per page,
or per previous match with ``nth_scope="parent"``. Every join is keyed by
page, so the cost grows with the matched nodes, never with page pairs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.operators.dom import TEXT, attr, class_tokens


@dataclass
class Step:
    """One step of a selection."""

    tag: str | None = None
    id: str | None = None
    classes: list[str] = field(default_factory=list)
    attrs_equal: dict[str, str] = field(default_factory=dict)
    attrs_contain: dict[str, str] = field(default_factory=dict)
    not_classes: list[str] = field(default_factory=list)
    axis: str = "descendant"
    nth: int | None = None
    nth_scope: str = "page"


def _predicate(step: Step) -> Column:
    cond = F.col("tag") != TEXT
    if step.tag:
        cond = cond & (F.col("tag") == step.tag)
    if step.id:
        cond = cond & (F.coalesce(attr("id"), F.lit("")) == step.id)
    for c in step.classes:
        cond = cond & F.array_contains(class_tokens(), c)
    for c in step.not_classes:
        cond = cond & ~F.array_contains(class_tokens(), c)
    for k, v in step.attrs_equal.items():
        cond = cond & F.coalesce(attr(k) == v, F.lit(False))
    for k, v in step.attrs_contain.items():
        cond = cond & F.coalesce(attr(k).contains(v), F.lit(False))
    return cond


def _element_positions(nodes: DataFrame) -> DataFrame:
    """Position of each element among its parent's elements (text nodes not counted)."""
    els = nodes.where(F.col("tag") != TEXT).select("page_id", "node_id", "parent_id")
    pos = F.row_number().over(Window.partitionBy("page_id", "parent_id").orderBy("node_id"))
    return els.withColumn("el_pos", pos)


def select_nodes(nodes: DataFrame, steps: list[Step]) -> DataFrame:
    """``(page_id, node_id, scope_id)`` of the nodes matched by the last step.

    ``scope_id`` is the match of the first step the node descends from, so a
    caller can group the final matches by their outer container.
    """
    current = None
    positions = None
    for i, step in enumerate(steps):
        cand = nodes.where(_predicate(step)).select("page_id", "node_id", "parent_id", "ancestors")
        if current is None:
            matched = cand.select("page_id", "node_id", F.col("node_id").alias("scope_id"),
                                  F.col("node_id").alias("prev_id"))
        elif step.axis == "child":
            matched = cand.join(current.select("page_id", F.col("node_id").alias("parent_id"), "scope_id"),
                                ["page_id", "parent_id"]).select("page_id", "node_id", "scope_id",
                                                                 F.col("parent_id").alias("prev_id"))
        elif step.axis == "next_sibling":
            if positions is None:
                positions = _element_positions(nodes)
            prev = current.join(positions, ["page_id", "node_id"]).select(
                "page_id", "parent_id", (F.col("el_pos") + 1).alias("el_pos"), "scope_id",
                F.col("node_id").alias("prev_id"),
            )
            matched = cand.join(positions.select("page_id", "node_id", "el_pos"), ["page_id", "node_id"]).join(
                prev, ["page_id", "parent_id", "el_pos"]
            ).select("page_id", "node_id", "scope_id", "prev_id")
        else:
            exploded = cand.select("page_id", "node_id", F.explode("ancestors").alias("prev_id"))
            matched = exploded.join(current.select("page_id", F.col("node_id").alias("prev_id"), "scope_id"),
                                    ["page_id", "prev_id"])
            # A node below several matches of the previous step is one match, scoped by the outermost.
            matched = matched.groupBy("page_id", "node_id").agg(
                F.min("scope_id").alias("scope_id"), F.min("prev_id").alias("prev_id")
            )
        if step.nth is not None:
            scope = ["page_id"] if step.nth_scope == "page" else ["page_id", "prev_id"]
            k = F.row_number().over(Window.partitionBy(*scope).orderBy("node_id"))
            matched = matched.withColumn("_k", k).where(F.col("_k") == step.nth).drop("_k")
        current = matched.select("page_id", "node_id", "scope_id")
        if i < len(steps) - 1:
            current = current.distinct()
    return current.distinct()
