"""Verify that loads sort the feed in input splits small enough to fit in task memory."""

import pytest

from kerbside.catalog import JOBS
from tests.support.volumes import count_tasks_per_load

# Number of fact table loads each job performs.
LOADS_PER_JOB = {
    "publish_star_catalog": 2,
    "arrival_star_load": 3,
}


@pytest.mark.parametrize("job", LOADS_PER_JOB)
def test_each_load_sorts_feed_in_small_splits(spark, tmp_path, job):
    assert count_tasks_per_load(spark, tmp_path, JOBS[job]) == [4] * LOADS_PER_JOB[job]
