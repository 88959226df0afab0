"""Profile enrichment: one row per profile job, image and bio from the job's fetched page."""

from __future__ import annotations

import json
import os

from gleaner.plans import profiles
from gleaner.sources.snapshots import usable_snapshots
from gleaner.sources.tables import read_table


def test_enrichment_composes_image_and_bio(spark, data_root):
    data_dir = os.path.join(data_root, "odd")
    jobs = [r for r in read_table(spark, data_dir, "jobs").collect() if r.type == "profile"]
    usable = {r.url for r in usable_snapshots(read_table(spark, data_dir, "snapshots")).select("url").collect()}
    images = {r.url: r.image for r in profiles.profile_images_job(spark, data_dir).collect()}
    blocks = {r.url: r.bio for r in profiles.profile_bio_block_job(spark, data_dir).collect()}
    longest = {r.url: r.bio for r in profiles.profile_bio_longest_job(spark, data_dir).collect()}
    got = {r.uuid: r for r in profiles.enrich_staff_profiles_job(spark, data_dir).collect()}
    assert set(got) == {j.uuid for j in jobs}
    for j in jobs:
        link = json.loads(j.data).get("profile_link")
        row = got[j.uuid]
        assert row.profile_link == link
        assert row.fetched == (link in usable)
        if link in usable:
            assert row.image == images[link]
            assert row.bio == (blocks[link] or longest[link])
        else:
            assert (row.image, row.bio) == (None, "")
