"""Properties: URL resolution agrees with urljoin, the parser survives any input, and results do not
depend on how rows are partitioned."""

from __future__ import annotations

import os
from urllib.parse import urljoin

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gleaner.functions.urls import resolve_url
from gleaner.operators.dom import parse_html
from gleaner.plans import ledger

SEGMENT = st.sampled_from(["a", "b", "..", ".", "", "x.html", "dir", "q%20s"])
BASES = st.sampled_from([
    "https://a.example.edu", "https://a.example.edu/", "https://a.example.edu/x/y", "https://a.example.edu/x/y/",
    "http://a.example.edu/p/q.html?k=1#top", "https://a.example.edu:8443/s/t?u=v",
])


@st.composite
def references(draw):
    path = "/".join(draw(st.lists(SEGMENT, max_size=5)))
    lead = draw(st.sampled_from(["", "/", "./", "../", "//cdn.example.edu/", "https://b.example.edu/"]))
    query = draw(st.sampled_from(["", "?z=1", "?"]))
    frag = draw(st.sampled_from(["", "#f", "#"]))
    return lead + path + query + frag


@settings(max_examples=1, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(BASES, references()), min_size=200, max_size=200))
def test_resolution_matches_urljoin(spark, pairs):
    df = spark.createDataFrame(pairs, "b string, h string")
    got = df.select("b", "h", resolve_url(F.col("b"), F.col("h")).alias("r")).collect()
    bad = [(r.b, r.h, r.r, urljoin(r.b, r.h)) for r in got if r.r != urljoin(r.b, r.h)]
    assert bad == []


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("<>/=\"' abcdpt&;#!-\n")), max_size=300))
def test_parser_survives_any_text(body):
    tree = parse_html(body)
    n = len(tree.tags)
    assert all(0 <= e < n and e >= i for i, e in enumerate(tree.ends))
    assert all(p < i for i, p in enumerate(tree.parents))


def test_job_state_does_not_depend_on_partitioning(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7", "32"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(tuple(r) for r in ledger.job_retry_state_job(spark, data_dir).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1] == results[2]
