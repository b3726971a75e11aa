"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from tenure.model.tables import TOPIC_RECORDS
from tenure.operators.messages import decode_records, is_valid
from tenure.plans import lake, monitoring, records, reporting
from tenure.plans.catalog import jobs
from tenure.session import session_settings
from tenure.sources.exports import read_table

READ_ONLY_JOBS = [
    name
    for name, job in jobs().items()
    if not {"store_dir", "lake_dir"} & set(job.__annotations__)
]


@pytest.fixture
def plan_of(spark, capsys, monkeypatch):
    """Yield a function that returns a DataFrame's physical plan as if its tables were too large to broadcast."""
    monkeypatch.setattr("tenure.operators.skew.is_batch_sized", lambda _: False)

    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    with session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.debug.maxToStringFields": 99,
        },
    ):
        yield explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_row_wise_python_udf_cross_join_or_unpartitioned_window(
    spark, odd, plan_of, name
):
    plan = plan_of(jobs()[name](spark, odd.folder))
    assert not re.search(
        "BatchEvalPython|CartesianProduct|BroadcastNestedLoopJoin|BroadcastExchange",
        plan,
    )
    assert not re.search(r"windowspecdefinition\(\w+#\w+ (ASC|DESC)", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd, plan_of):
    expiring_plan = plan_of(reporting.expiring_soon(spark, odd.folder))
    assert re.search(
        r"PushedFilters:.*EqualTo\(status,active\).*GreaterThan\(expires_at",
        expiring_plan,
    )
    assert "StringStartsWith(performed_by,cs_agent:)" in plan_of(
        reporting.audit_search(spark, odd.folder)
    )
    assert "event_payload" not in plan_of(
        reporting.subscription_summary(spark, odd.folder)
    )
    assert "record_value" not in plan_of(monitoring.traffic_bursts(spark, odd.folder))
    assert "amount_usd" not in plan_of(records.dedup_events(spark, odd.folder))


def test_offset_ranges_are_pushed_down_without_a_join(spark, odd, plan_of):
    plan = plan_of(records.scan_event_log(spark, odd.folder))
    assert (
        re.search(r"PushedFilters:.*GreaterThanOrEqual\(kafka_offset", plan)
        and "Join" not in plan
    )


def test_raw_log_lines_are_filtered_before_parsing(spark, odd, plan_of):
    assert "StringContains(log_line,subscription_id)" in plan_of(
        monitoring.dlq_log_search(spark, odd.folder)
    )


def test_lake_queries_use_partition_pruning(spark, odd, plan_of):
    active_df = lake.export_subscriptions_lake(spark, odd.folder).filter(
        "status = 'active'"
    )
    assert re.search(r"PartitionFilters: \[.*status", plan_of(active_df))
    single_day_df = lake.export_transactions_lake(spark, odd.folder, cuts=[]).filter(
        "processed_day = '2024-12-01'"
    )
    assert re.search(r"PartitionFilters: \[.*processed_day", plan_of(single_day_df))


def test_messages_are_parsed_once_regardless_of_filters(spark, odd, plan_of):
    decoded_df = decode_records(read_table(spark, odd.folder, TOPIC_RECORDS))
    assert (
        plan_of(decoded_df.filter(is_valid()).filter("amount_usd > 5")).count(
            "parseJson"
        )
        == 1
    )


def test_decoder_codegen_stays_below_jit_method_size_limit(spark, odd, capsys):
    decode_records(read_table(spark, odd.folder, TOPIC_RECORDS)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_recent_transactions_applies_window_group_limit_before_shuffle(
    spark, odd, plan_of
):
    assert re.search(
        r"row_number\(\), 5, Partial",
        plan_of(reporting.recent_transactions(spark, odd.folder)),
    )
