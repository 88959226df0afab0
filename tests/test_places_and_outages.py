"""Neighbouring colleges and outages of sites against plain-Python versions on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby
from math import asin, cos, radians, sin, sqrt

import pytest

from gleaner.operators.outages import host_outages
from gleaner.operators.places import nearby
from gleaner.sources.tables import SNAPSHOTS_SCHEMA


def kilometres(a, b):
    (lat1, lon1), (lat2, lon2) = [tuple(map(radians, p)) for p in (a, b)]
    return 2 * 6371 * asin(min(1, sqrt(sin((lat2 - lat1) / 2) ** 2 + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2)))


def test_nearest_places_equal_brute_force(spark):
    draw = random.Random(3)
    spots = [(i, draw.gauss(40, 2), draw.gauss(-90, 3)) for i in range(150)] + [(200 + i, 12.5, 7.25) for i in range(20)]
    spots += [(300, 10.0, 179.99), (301, 10.0, -179.99), (302, -90.0, 0.0), (303, 90.0, 0.0), (304, 90.0, 50.0)]
    found = {(r.unitid, r["rank"]): (r.neighbour_id, r.distance_km) for r in nearby(spark.createDataFrame(spots, "unitid long, lat double, lon double"), 3).collect()}
    assert len(found) == 3 * len(spots)
    for i, *place in spots:
        near = sorted((round(kilometres(place, other), 6), j) for j, *other in spots if j != i)[:3]
        assert [found[i, r][1] for r in (1, 2, 3)] == pytest.approx([d for d, _ in near], abs=1e-5)
        if 200 <= i < 220:
            assert [found[i, r][0] for r in (1, 2, 3)] == [j for _, j in near]
    few = nearby(spark.createDataFrame(spots[:2], "unitid long, lat double, lon double"))
    assert sorted((r.unitid, r["rank"], r.neighbour_id) for r in few.collect()) == [(0, 1, 1), (1, 1, 0)]


def test_outages_equal_a_walk_through_all_fetches(spark):
    draw = random.Random(5)
    start = dt.datetime(2026, 3, 1)
    rows = []
    for page_id in range(400):
        host, status = draw.choice("aab"), draw.choice([0, 200, 404, 403, 429, 500, 503])
        at = start + dt.timedelta(minutes=20 * draw.randint(0, 300))
        rows.append({"page_id": page_id, "url": f"https://{host}.example.edu/{draw.randint(0, 60)}", "status": status, "fetched_at": at, "body": "<p>" if status == 200 else None})
    delivered = {r["url"] for r in rows if r["status"] == 200}
    want = {}
    for _, fetches in groupby(sorted(rows, key=lambda r: (r["url"][:9], r["fetched_at"], r["page_id"])), lambda r: r["url"][:9]):
        runs = [(down, list(run)) for down, run in groupby(fetches, lambda r: r["status"] not in (200, 404))]
        for i, (down, run) in enumerate(runs):
            if down:
                after = runs[i + 1][1][0]["fetched_at"] if i + 1 < len(runs) else None
                lost = sorted({r["url"] for r in run} - delivered)
                want[run[0]["page_id"]] = (run[0]["fetched_at"], run[-1]["fetched_at"], after, len(run), lost)
    table = spark.createDataFrame([tuple(r.get(f.name) for f in SNAPSHOTS_SCHEMA) for r in rows], SNAPSHOTS_SCHEMA)
    plain = host_outages(table).collect()
    assert {r.first_page_id: (r.started_at, r.last_down_at, r.recovered_at, r.n_fetches, r.lost_urls) for r in plain} == want
