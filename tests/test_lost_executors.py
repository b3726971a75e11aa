"""Tests that results stay correct when an executor's shuffle outputs are lost mid-job."""

import pytest

from tenure.plans.catalog import jobs
from tests import brute_force
from tests.tables import assert_same_rows


@pytest.mark.usefixtures("hot_keys", "failing_executor")
@pytest.mark.parametrize("name", ["subscription_history"])
def test_row_numbers_stay_consecutive_and_ordered_after_executor_loss(spark, odd, name):
    assert_same_rows(
        jobs()[name](spark, odd.folder), brute_force.expected_rows(name, odd)
    )
