"""Tests for job filter options, SQL views and the CLI."""

import re
from pathlib import Path

import pytest

from tenure import cli
from tenure.model.tables import LEDGER, TOPIC_RECORDS
from tenure.plans import monitoring, records, reporting
from tenure.plans.catalog import jobs
from tenure.sources.exports import read_table
from tests import brute_force, rows
from tests.odd_tables import CUSTOMER_IDS, SUBSCRIPTION_IDS
from tests.tables import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    "name", ["subscription_summary", "expiring_soon", "dlq_summary", "revenue_by_plan"]
)
def test_jobs_register_named_sql_views(spark, odd, name):
    jobs()[name](spark, odd.folder)
    assert_same_rows(spark.sql(f"SELECT * FROM v_{name}"), odd.sql_result(name))


def test_audit_search_filters_by_agent_and_subscription(spark, odd):
    hits_df = reporting.audit_search(
        spark,
        odd.folder,
        agent="7",
        subscription_id=SUBSCRIPTION_IDS[0],
        start=None,
        end=None,
    )
    agent_rows = [
        row for row in odd.lifecycle_events if row.performed_by == "cs_agent:7"
    ]
    matching_rows = [
        row for row in agent_rows if row.subscription_id == SUBSCRIPTION_IDS[0]
    ]
    newest_first = sorted(
        matching_rows, key=lambda row: (row.created_at, row.id), reverse=True
    )
    assert_same_rows(
        collect_rows(hits_df, "hit_no", "id"),
        enumerate((row.id for row in newest_first), start=1),
    )


def test_list_subscriptions_filters_by_customer_and_paginates(spark, odd):
    no_filters = {
        "statuses": (),
        "plans": (),
        "expires_from": None,
        "expires_before": None,
    }
    pages_df = reporting.list_subscriptions(
        spark, odd.folder, customer_id=CUSTOMER_IDS[0], page_size=3, **no_filters
    )
    ids = sorted(
        row.id for row in odd.subscriptions if row.customer_id == CUSTOMER_IDS[0]
    )
    expected = [
        (row_id, index // 3 + 1, index % 3 + 1) for index, row_id in enumerate(ids)
    ]
    assert_same_rows(collect_rows(pages_df, "id", "page_no", "row_no"), expected)


def test_log_searches_filter_by_event_type_and_subscription(spark, odd):
    received_rows = [
        row
        for row in brute_force.expected_rows("intake_trail", odd)
        if row[5] == "refund"
    ]
    assert_same_rows(
        monitoring.intake_trail(spark, odd.folder, event_type="refund"), received_rows
    )
    dlq_rows = [
        row
        for row in brute_force.expected_rows("dlq_log_search", odd)
        if row[2] == SUBSCRIPTION_IDS[0]
    ]
    assert_same_rows(
        monitoring.dlq_log_search(
            spark, odd.folder, subscription_id=SUBSCRIPTION_IDS[0]
        ),
        dlq_rows,
    )
    assert received_rows and dlq_rows


def test_scan_event_log_respects_offset_ranges(spark, odd):
    options = {
        "start_offsets": {"sub.expiry": {0: 300}},
        "end_offsets": {"sub.expiry": {"0": 600, "1": 200}},
    }
    scanned_df = records.scan_event_log(
        spark, odd.folder, topics=["sub.expiry"], **options
    )
    offset_ranges = {0: range(300, 600), 1: range(200), 2: range(10_000)}
    offsets = [
        (row.kafka_partition, row.kafka_offset)
        for row in odd.topic_records
        if row.kafka_topic == "sub.expiry"
    ]
    expected = [
        (partition, offset)
        for partition, offset in offsets
        if offset in offset_ranges[partition]
    ]
    assert_same_rows(
        collect_rows(scanned_df, "kafka_partition", "kafka_offset"), expected
    )


def test_every_job_is_documented():
    jobs_doc = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", jobs_doc, re.MULTILINE) == list(jobs())


def test_cli_parses_job_options():
    command = 'run scan_event_log --data d --topics a b --end-offsets {"a":{"0":5}}'
    args = cli.build_parser().parse_args(command.split())
    assert (args.topics, args.end_offsets, args.start_offsets) == (
        ["a", "b"],
        {"a": {"0": 5}},
        None,
    )


def test_cli_runs_job_and_writes_output(spark, odd, tmp_path):
    cli.main(
        f"run recent_transactions --data {odd.folder} --latest 1 --output {tmp_path}/result".split()
    )
    latest_rows = [row for row in odd.sql_result("recent_transactions") if row[1] == 1]
    assert_same_rows(spark.read.parquet(f"{tmp_path}/result"), latest_rows)


def test_cli_consumes_queries_and_exports(spark, tmp_path, capsys):
    topic_records = rows.make_topic_records(
        rows.event("new_subscription"), rows.event("renewal", minute=1)
    )
    spark.createDataFrame(topic_records, TOPIC_RECORDS.ddl).write.parquet(
        f"{tmp_path}/landed"
    )
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]
    cli.main(
        [
            "consume",
            "--source",
            f"{tmp_path}/landed",
            "--progress",
            f"{tmp_path}/progress",
            *warehouse_args,
        ]
    )
    cli.main(
        ["sql", "SELECT plan || ' ' || mrr_usd FROM v_revenue_by_plan", *warehouse_args]
    )
    assert "premium 9.99" in capsys.readouterr().out
    cli.main(["export", "--to", f"{tmp_path}/export", *warehouse_args])
    assert read_table(spark, f"{tmp_path}/export", LEDGER).count() == 2
