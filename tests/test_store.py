"""Tests for the table store and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tenure.model.tables import SUBSCRIPTIONS, Table
from tenure.session import run_concurrently
from tenure.sources import store as store_module
from tenure.sources.scratch import materialize, scratch_scope, get_shared_folder
from tenure.sources.store import Store
from tests.rows import subscription, subscription_id
from tests.tables import assert_same_rows, collect_rows, write_tables

FIRST_TABLE = Table("first", "id bigint, label string", key=("id",))
SECOND_TABLE = Table("second", "id bigint, label string", key=("id",), split_by="label")


def make_labelled_df(spark, label, *ids):
    return spark.sql(
        "SELECT explode(:ids) AS id, :label AS label",
        {"ids": list(ids), "label": label},
    )


def test_multi_table_commit_is_atomic(spark, store_dir):
    store = Store(spark, store_dir)
    with store.commit() as commit:
        commit.append(FIRST_TABLE, make_labelled_df(spark, "a", 1))
        commit.append(SECOND_TABLE, make_labelled_df(spark, "a", 2))
        before = Store(spark, store_dir).snapshot()
    assert before.read(FIRST_TABLE).isEmpty() and before.read(SECOND_TABLE).isEmpty()
    after = Store(spark, store_dir).snapshot()
    assert collect_rows(after.read(FIRST_TABLE)) == [(1, "a")] and collect_rows(
        after.read(SECOND_TABLE)
    ) == [(2, "a")]


def test_failed_commit_leaves_no_visible_writes(spark, store_dir):
    store = Store(spark, store_dir)
    with pytest.raises(ZeroDivisionError), store.commit() as commit:
        run_concurrently(
            spark,
            lambda: commit.append(FIRST_TABLE, make_labelled_df(spark, "lost", 1)),
            lambda: 1 / 0,
        )
    with store.commit() as commit:
        commit.append(FIRST_TABLE, make_labelled_df(spark, "kept", 1))
    assert collect_rows(store.read(FIRST_TABLE)) == [(1, "kept")]


def test_concurrent_writer_that_commits_second_fails(spark, store_dir):
    with pytest.raises(FileExistsError), Store(
        spark, store_dir
    ).commit() as slow_commit:
        slow_commit.append(FIRST_TABLE, make_labelled_df(spark, "slow", 1))
        with Store(spark, store_dir).commit() as fast_commit:
            fast_commit.append(FIRST_TABLE, make_labelled_df(spark, "fast", 1))
    assert collect_rows(Store(spark, store_dir).read(FIRST_TABLE)) == [(1, "fast")]


def test_read_returns_latest_upsert_before_and_after_compaction(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    store, expected = Store(spark, store_dir), {}
    for index in range(4):
        with store.commit() as commit:
            commit.upsert(FIRST_TABLE, make_labelled_df(spark, f"v{index}", 100, index))
        expected |= dict.fromkeys((100, index), f"v{index}")
        assert_same_rows(store.read(FIRST_TABLE), expected.items())
    assert len(store.snapshot().manifest.upserts[FIRST_TABLE.name]) == 1
    assert_same_rows(
        store.snapshot(version=1).read(FIRST_TABLE), [(0, "v0"), (100, "v0")]
    )


def test_compaction_merges_small_appends_and_skips_large_ones(
    spark, store_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    monkeypatch.setattr(store_module, "SMALL_FOLDER_BYTES", 10_000)
    store, locations = Store(spark, store_dir), []
    for ids in (range(-9000, 0), range(1), range(1, 2), range(2, 3), range(3, 4)):
        with store.commit() as commit:
            commit.append(
                SECOND_TABLE,
                spark.range(ids.start, ids.stop, 1, 1).selectExpr("id", "'a' AS label"),
            )
        locations.append(store.snapshot().locations(SECOND_TABLE))
    assert [len(dirs) for dirs in locations] == [1, 2, 3, 3, 3]
    assert locations[-1][0] == locations[0][0]
    assert_same_rows(
        store.read(SECOND_TABLE), [(row_id, "a") for row_id in range(-9000, 4)]
    )


def test_small_upserts_do_not_rewrite_a_large_table(spark, store_dir, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    store = Store(spark, store_dir)
    with store.commit() as commit:
        commit.append(FIRST_TABLE, spark.range(9000).selectExpr("id", "'old' AS label"))
    for index in range(6):
        with store.commit() as commit:
            commit.upsert(FIRST_TABLE, make_labelled_df(spark, f"v{index}", 100, index))
    snapshot = store.snapshot()
    assert snapshot.locations(FIRST_TABLE) == store.snapshot(version=1).locations(
        FIRST_TABLE
    )
    assert len(snapshot.manifest.upserts[FIRST_TABLE.name]) <= 2
    assert_same_rows(
        snapshot.read(FIRST_TABLE).filter("label != 'old'"),
        [(100, "v5"), *((n, f"v{n}") for n in range(6))],
    )


def test_max_id_lookup_does_not_rescan_files(spark, store_dir):
    store, max_ids = Store(spark, store_dir), []
    for new_id in (7, 3, 9, 8):
        with store.commit() as commit:
            max_ids.append(commit.highest(FIRST_TABLE))
            # Corrupt the files that were already scanned so that reading them again would fail.
            for location in commit.locations(FIRST_TABLE):
                for file in Path(urlparse(location).path).glob("part-*"):
                    file.write_bytes(b"unreadable")
            commit.append(FIRST_TABLE, make_labelled_df(spark, "a", new_id))
    assert max_ids == [None, 7, 7, 9]


def test_special_partition_values_round_trip(spark, store_dir):
    labels = ["", "007", "a/b=c", "50% *", "größe"]
    store = Store(spark, store_dir)
    with store.commit() as commit:
        commit.replace(
            SECOND_TABLE,
            spark.createDataFrame(list(enumerate(labels)), SECOND_TABLE.ddl),
        )
    assert_same_rows(store.read(SECOND_TABLE), enumerate(labels))


def test_seed_location_is_persisted_and_seed_files_are_unmodified(
    spark, tmp_path, store_dir
):
    seed = write_tables(
        tmp_path / "seed", subscriptions=[subscription(1), subscription(2)]
    )
    original_contents = {
        path: path.read_bytes() for path in Path(seed.folder).iterdir()
    }
    with Store(spark, store_dir, seed.folder).commit() as commit:
        subscription_df = commit.read(SUBSCRIPTIONS).filter(
            f"id = '{subscription_id(1)}'"
        )
        commit.upsert(SUBSCRIPTIONS, subscription_df.replace("active", "expired"))
    statuses = collect_rows(Store(spark, store_dir).read(SUBSCRIPTIONS), "id", "status")
    assert_same_rows(
        statuses, [(subscription_id(1), "expired"), (subscription_id(2), "active")]
    )
    assert {
        path: path.read_bytes() for path in Path(seed.folder).iterdir()
    } == original_contents


def test_scratch_scope_uses_shared_storage_and_deletes_only_its_own_files(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_path = get_file_path(materialize(spark.range(1)))
    with scratch_scope(spark):
        (scoped_path,) = run_concurrently(
            spark, lambda: get_file_path(materialize(spark.range(1)))
        )
        assert scoped_path.exists()
    assert unscoped_path.exists() and not scoped_path.exists()
    assert all(
        path.is_relative_to(urlparse(get_shared_folder(spark)).path)
        for path in (scoped_path, unscoped_path)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
