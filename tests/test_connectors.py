"""Tests for the Spark calls made by the Kafka and PostgreSQL connectors, without a live broker or database."""

from unittest.mock import MagicMock
from uuid import UUID

import duckdb
import pytest

from tenure import cli
from tenure.model.tables import DEAD_LETTERS, LEDGER, TOPIC_RECORDS, AUDIT_TRAIL
from tenure.plans import monitoring, reporting
from tenure.session import session_settings
from tenure.sources import kafka, postgres
from tenure.sources.exports import read_table
from tests import brute_force
from tests.brute_force.rules import group_by
from tests.rows import START
from tests.tables import assert_same_rows, collect_rows

# Both addresses are test placeholders.
SERVERS = "broker.example:9092"
URL = "jdbc:postgresql://database.example/billing"


def test_converts_kafka_rows_to_topic_records(spark):
    columns = "key binary, value binary, topic string, `partition` int, `offset` bigint, `timestamp` timestamp"
    source_df = spark.createDataFrame(
        [(b"k", b"v", "t", 1, 2, START, 0)], f"{columns}, timestampType int"
    )
    converted_df = kafka.from_kafka_rows(source_df)
    assert dict(converted_df.dtypes) == TOPIC_RECORDS.types
    assert collect_rows(converted_df) == [(b"k", b"v", "t", 1, 2, START)]


@pytest.mark.parametrize("connections", [1, 2, 16])
def test_uuid_range_predicates_match_each_row_exactly_once(connections):
    predicates = postgres.range_predicates(postgres.uuid_range_boundaries(connections))
    match_count = " + ".join(
        f"CAST({predicate} AS INTEGER)" for predicate in predicates
    )
    assert len(predicates) == connections
    for uuid_int in (0, 2**127 - 1, 2**127, 2**128 - 1):
        assert duckdb.sql(
            f"SELECT {match_count} FROM (SELECT UUID '{UUID(int=uuid_int)}' AS id)"
        ).fetchall() == [(1,)]


def test_kafka_reads_set_topic_and_offset_options():
    session = MagicMock()
    kafka.read_topics(session, SERVERS, ["sub.refund"], start={"sub.refund": {0: 5}})
    assert session.read.load.call_args.kwargs == {
        "format": "kafka",
        "kafka.bootstrap.servers": SERVERS,
        "subscribe": "sub.refund",
        "startingOffsets": '{"sub.refund": {"0": 5, "1": -2, "2": -2}}',
        "endingOffsets": "latest",
        "minPartitions": session.conf.get.return_value,
    }
    kafka.stream_topics(session, SERVERS)
    assert len(session.readStream.load.call_args.kwargs["subscribe"].split(",")) == 6


def test_jdbc_read_partitions_serial_keys_between_min_and_max():
    session = MagicMock()
    session.read.jdbc.return_value.first.return_value = (100, 400)
    postgres.PostgresDatabase(session, URL, connections=3).read(AUDIT_TRAIL)
    assert session.read.jdbc.call_args.kwargs["predicates"] == [
        "id < 200",
        "id >= 200 AND id < 300",
        "id >= 300",
    ]


def test_ledger_upsert_stages_rows_and_merges_into_transactions_table():
    session, df = MagicMock(), MagicMock()
    postgres.PostgresDatabase(session, URL).upsert(LEDGER, df)
    write_call = df.selectExpr.return_value.write.jdbc.call_args
    read_calls = session.read.jdbc.call_args_list
    create_sql, merge_sql, drop_sql = (
        call.kwargs["properties"]["sessionInitStatement"] for call in read_calls
    )
    assert write_call.args[0] == URL and write_call.kwargs["mode"] == "append"
    assert all(
        write_call.args[1] in statement
        for statement in (create_sql, merge_sql, drop_sql)
    )
    assert merge_sql.startswith("INSERT INTO transactions ")


def test_merge_deduplicates_staged_rows_and_is_idempotent():
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE TABLE dlq_events ({DEAD_LETTERS.ddl}, PRIMARY KEY (id))"
        )
        connection.execute(f"CREATE TABLE staged ({DEAD_LETTERS.ddl})")
        connection.execute(
            "INSERT INTO dlq_events (id, retry_count) VALUES (1, 0), (2, 0)"
        )
        connection.execute(
            "INSERT INTO staged (id, retry_count) VALUES (2, 5), (2, 5), (3, 6)"
        )
        for _ in range(2):
            connection.execute(postgres.build_merge_statement(DEAD_LETTERS, "staged"))
        assert connection.sql(
            "SELECT id, retry_count FROM dlq_events ORDER BY id"
        ).fetchall() == [(1, 0), (2, 5), (3, 6)]


def test_source_partition_is_spread_across_tasks_preserving_per_key_order(spark):
    columns = (
        "binary(string(id % 50)) AS record_key",
        "binary(string(id)) AS record_value",
        "id AS kafka_offset",
    )
    records_df = spark.range(1000, 0, -1).selectExpr(
        *columns, "'t' AS kafka_topic", "0 AS kafka_partition"
    )
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": 8, "spark.sql.adaptive.enabled": False}
    ):
        kafka_df = kafka.to_kafka_rows(records_df, partitions=5)
        rows = collect_rows(
            kafka_df, "key", "spark_partition_id()", "partition", "int(string(value))"
        )
    assert len({task for _, task, _, _ in rows}) == 8 and {
        partition for _, _, partition, _ in rows
    } == set(range(5))
    for key_rows in group_by(rows, lambda row: row[0]).values():
        assert len({row[1:3] for row in key_rows}) == 1 and key_rows == sorted(key_rows)


def test_jobs_run_on_data_ingested_by_cli_from_kafka_and_postgres(
    spark, odd, tmp_path, monkeypatch
):
    mock_read_topics = MagicMock(
        return_value=read_table(spark, odd.folder, TOPIC_RECORDS)
    )
    monkeypatch.setattr(kafka, "read_topics", mock_read_topics)
    monkeypatch.setattr(
        postgres.PostgresDatabase,
        "read",
        lambda _, table: read_table(spark, odd.folder, table),
    )
    cli.main(
        [
            "land",
            "--kafka",
            SERVERS,
            "--end-offsets",
            '{"sub.refund": {"0": 9}}',
            "--to",
            str(tmp_path),
        ]
    )
    cli.main(["import", "--database", URL, "--to", str(tmp_path)])
    assert mock_read_topics.call_args.args[3:] == (None, {"sub.refund": {"0": 9}}, 3)
    for job in (monitoring.topic_health, reporting.subscription_summary):
        assert_same_rows(
            job(spark, str(tmp_path)), brute_force.expected_rows(job.__name__, odd)
        )
