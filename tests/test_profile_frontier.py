"""The profile frontier: one job per distinct profile link of the extracted staff."""

from __future__ import annotations

import json
import os

from gleaner.plans import directory


def test_one_job_per_link(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    staff = directory.extract_staff_job(spark, data_dir).collect()
    links = {r.profile_link for r in staff if r.profile_link}
    jobs = directory.build_profile_frontier_job(spark, data_dir).collect()
    assert len(jobs) == len(links) == len({j.job_id for j in jobs})
    for j in jobs:
        data = json.loads(j.data)
        assert data["profile_link"] in links and j.type == "profile" and j.retry_count == 0
    again = {j.job_id for j in directory.build_profile_frontier_job(spark, data_dir).collect()}
    assert again == {j.job_id for j in jobs}
