"""Tests for table contents after load, update and retention jobs."""

from datetime import timedelta

import pytest

from tenure.model.tables import TOPIC_RECORDS
from tenure.monitoring.logs import TYPED_LOGS
from tenure.operators.event_log import RETAINED_LOG, apply_retention
from tenure.plans import monitoring, records, upkeep
from tenure.sources.store import Store
from tests import brute_force
from tests.rows import CUSTOMER_ID, START, subscription, subscription_id
from tests.tables import assert_same_rows, at, collect_rows, write_tables


def test_defaults_fill_omitted_columns_but_not_nulls(spark, tmp_path):
    documents = [
        '{"id": 41, "event_payload": {"a": [1]}}',
        '{"retry_count": null}',
        '{"id": null, "resolved": "y"}',
    ]
    documents.append('{"id": 9223372036854775807}')
    staged = [
        {"stage_id": n, "target_table": "dlq_events", "row_json": text}
        for n, text in enumerate(documents)
    ]
    typed_df = upkeep.apply_table_defaults(
        spark, write_tables(tmp_path, staged_rows=staged).folder, table="dlq_events"
    )
    now = at("2025-01-02")
    assert sorted(
        collect_rows(
            typed_df,
            "stage_id",
            "id",
            "event_payload",
            "retry_count",
            "resolved",
            "created_at",
        )
    ) == [
        (0, 41, '{"a":[1]}', 0, False, now),
        (1, 42, None, None, False, now),
        (2, None, None, 0, True, now),
        (3, 2**63 - 1, None, 0, False, now),
    ]


@pytest.mark.parametrize("job", [upkeep.upsert_customers, upkeep.update_subscriptions])
def test_update_jobs_are_idempotent(spark, odd, store_dir, job):
    job(spark, odd.folder, store_dir=store_dir)
    assert_same_rows(
        job(spark, odd.folder, store_dir=store_dir),
        brute_force.expected_rows(job.__name__, odd),
    )


@pytest.mark.usefixtures("hot_keys")
def test_expiry_chain_can_span_all_partitions(spark, tmp_path):
    def make_renewal_row(index):
        start, end = (START + timedelta(days=days) for days in (index, index + 1))
        payload = f'{{"previous_expiry": "{start}", "new_expiry": "{end}"}}'
        foreign_keys = {
            "subscription_id": subscription_id(1),
            "customer_id": CUSTOMER_ID,
        }
        return {
            "id": index,
            **foreign_keys,
            "event_type": "renewal",
            "event_payload": payload,
            "created_at": START,
        }

    tables = write_tables(
        tmp_path, lifecycle_events=[make_renewal_row(index) for index in range(3000)]
    )
    chains = collect_rows(
        upkeep.expiry_chains(spark, tables.folder), "id", "root_id", "depth"
    )
    assert_same_rows(chains, [(index, 0, index) for index in range(3000)])


def test_retention_preserves_recent_records_and_is_idempotent(spark, odd, store_dir):
    records.apply_retention(spark, odd.folder, store_dir=store_dir)
    store = Store(spark, store_dir)
    recent_rows = [
        tuple(vars(row).values())
        for row in odd.topic_records
        if row.arrived_at >= at("2025-03-25")
    ]
    assert_same_rows(
        collect_rows(store.read(RETAINED_LOG), *TOPIC_RECORDS.columns), recent_rows
    )
    rerun_report_df = apply_retention(store, store.read(RETAINED_LOG), "2025-04-01")
    assert collect_rows(rerun_report_df, "sum(kept)", "sum(dropped)") == [
        (len(recent_rows), 0)
    ]


def test_log_table_preserves_unknown_fields_and_corrupt_lines(
    spark, tmp_path, store_dir
):
    texts = ['{"msg": "hello", "pod": {"zone": 1}, "b": null}', '{"msg": "cut o']
    lines = [
        {"line_id": n, "container": "c", "shipped_at": START, "log_line": text}
        for n, text in enumerate(texts)
    ]
    monitoring.scan_service_logs(
        spark,
        write_tables(tmp_path / "data", service_logs=lines).folder,
        store_dir=store_dir,
    )
    actual = sorted(
        collect_rows(
            Store(spark, store_dir).read(TYPED_LOGS),
            "line_id",
            "extra_values",
            "corrupt_line",
        )
    )
    assert actual == [
        (0, [("b", "null"), ("pod", '{"zone":1}')], None),
        (1, None, texts[1]),
    ]
