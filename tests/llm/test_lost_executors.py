"""Test that results are unchanged when shuffle outputs are lost mid-job."""

import pytest

from tenure.llm import jobs
from tests.tables import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "job", [jobs.backoff_scores, jobs.packed_pieces, jobs.source_mix]
)
def test_order_dependent_jobs_are_deterministic_under_executor_loss(
    request, spark, data_root, job
):
    baseline = collect_rows(job(spark, data_root / "sf0.001"))
    request.getfixturevalue("hot_keys")
    request.getfixturevalue("failing_executor")
    assert_same_rows(job(spark, data_root / "sf0.001"), baseline)
