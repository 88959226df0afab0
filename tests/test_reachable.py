"""Reachable pages against a breadth-first search in plain Python over the same stored pages."""

from __future__ import annotations

import os
from collections import deque
from urllib.parse import urldefrag, urljoin, urlsplit

import pytest

from gleaner.operators.ledger import load_seeds
from gleaner.plans import links
from gleaner.sources.snapshots import usable_snapshots
from gleaner.sources.tables import read_table
from tests import brute


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_reachable_pages(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    pages = {r.url: brute.Page(r.url, r.body)
             for r in usable_snapshots(read_table(spark, data_dir, "snapshots")).select("url", "body").collect()}
    out_links = {}
    for u, p in pages.items():
        targets = set()
        for i in range(p.n):
            href = p.attrs[i].get("href") if p.tags[i] == "a" else None
            if href is not None:
                targets.add(urldefrag(urljoin(u, href))[0])
        out_links[u] = targets
    want = set()
    for s in load_seeds(read_table(spark, data_dir, "seeds")).collect():
        if s.url not in pages:
            continue
        host = (urlsplit(s.url).hostname or "").lower()
        depth = {s.url: 0}
        queue = deque([s.url])
        while queue:
            u = queue.popleft()
            for t in out_links[u]:
                if t in pages and t not in depth and (urlsplit(t).hostname or "").lower() == host:
                    depth[t] = depth[u] + 1
                    queue.append(t)
        want |= {(s.school_id, u, d) for u, d in depth.items()}
    got = {tuple(r) for r in links.reachable_pages_job(spark, data_dir).collect()}
    assert got == want
