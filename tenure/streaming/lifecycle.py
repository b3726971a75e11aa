"""Maintain live subscription statuses from a stream of typed events.

A subscription's state includes every applied idempotency key, which for a hot subscription is too
large for one state store row. State is therefore kept in tables, and each micro-batch runs `replay`.
The tables are filtered to the batch's keys on read and are never shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, max_by, struct
from pyspark.sql.streaming import StreamingQuery

from tenure.model.lifecycle import APPLIED, DUPLICATE, ILLEGAL, LATE
from tenure.model.tables import DEAD_LETTERS, QUEUE_ORDER, Table
from tenure.operators.consumer import subscriptions_of
from tenure.operators.dead_letters import as_letters, rejection_reason
from tenure.operators.history import unseen
from tenure.operators.messages import encode_events, is_valid, validate_events
from tenure.operators.replay import opening_statuses, replay, with_verdicts
from tenure.operators.skew import lookup_join, only_keys_of
from tenure.session import run_concurrently
from tenure.sources.scratch import materialize
from tenure.sources.store import Commit, Store
from tenure.streaming.runner import UNTIL_CAUGHT_UP, Trigger, write_to_store

LIVE_STATUSES = Table(
    "live_statuses",
    "subscription_id string, status string, applied bigint, duplicates bigint, late bigint, "
    "illegal bigint, last_applied_at timestamp",
    key=("subscription_id",),
)
STATUS_CHANGES = Table(
    "status_changes",
    "event_id string, subscription_id string, occurred_at timestamp, status_before string, status_after string",
    key=("event_id",),
)
EVENT_OUTCOMES = Table(
    "event_outcomes",
    "event_id string, queued_at timestamp, subscription_id string, idempotency_key string, outcome string",
    key=("event_id",),
)

_COUNTERS = {
    "applied": APPLIED,
    "duplicates": DUPLICATE,
    "late": LATE,
    "illegal": ILLEGAL,
}


def start_lifecycle(
    events: DataFrame, store: Store, checkpoint: str, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Apply events to each subscription in queue order, starting from its stored status.

    Status changes are appended as they happen, and late and illegal events are routed to dlq_events.
    """
    return write_to_store(events, store, checkpoint, trigger, _process_batch)


def _process_batch(commit: Commit, batch: DataFrame) -> None:
    history = commit.read(EVENT_OUTCOMES)
    events = materialize(
        validate_events(unseen(batch, history, QUEUE_ORDER)).filter(is_valid())
    )

    live_statuses = commit.read(
        LIVE_STATUSES, partial(only_keys_of, events, keys=LIVE_STATUSES.key)
    )
    stored_statuses = opening_statuses(subscriptions_of(commit, events))
    initial_statuses = live_statuses.unionByName(
        stored_statuses.join(live_statuses, "subscription_id", "left_anti"),
        allowMissingColumns=True,
    )

    join_keys = ["subscription_id", "idempotency_key"]
    applied_keys = only_keys_of(
        events, history.filter(f"outcome = '{APPLIED}'"), join_keys
    )
    flagged_events = lookup_join(
        events,
        applied_keys.selectExpr(*join_keys, f"'{DUPLICATE}' AS refusal"),
        join_keys,
    )
    outcomes = materialize(
        replay(flagged_events, QUEUE_ORDER, initial_statuses, reject_late=True)
    )

    def write_dead_letters() -> None:
        rejected = with_verdicts(events, QUEUE_ORDER, outcomes).filter(
            col("outcome").isin(LATE, ILLEGAL)
        )
        records = encode_events(rejected).select(
            *QUEUE_ORDER,
            "kafka_topic",
            "record_value",
            col("queued_at").alias("arrived_at"),
            rejection_reason().alias("error_reason"),
        )
        commit.append(
            DEAD_LETTERS, as_letters(records, QUEUE_ORDER, commit.highest(DEAD_LETTERS))
        )

    run_concurrently(
        commit.spark,
        write_dead_letters,
        lambda: commit.upsert(
            LIVE_STATUSES, _compute_updated_statuses(live_statuses, outcomes)
        ),
        lambda: commit.append(
            STATUS_CHANGES,
            outcomes.filter("status_before IS DISTINCT FROM status_after"),
        ),
        lambda: commit.append(EVENT_OUTCOMES, outcomes),
    )


def _compute_updated_statuses(
    live_statuses: DataFrame, outcomes: DataFrame
) -> DataFrame:
    batch_summary = outcomes.groupBy("subscription_id").agg(
        max_by("status_after", struct(*QUEUE_ORDER)).alias("status"),
        *(
            expr(f"count_if(outcome = '{outcome}') AS {name}")
            for name, outcome in _COUNTERS.items()
        ),
        expr(
            f"max(occurred_at) FILTER (WHERE outcome = '{APPLIED}') AS last_applied_at"
        ),
    )
    return batch_summary.join(
        live_statuses.selectExpr("subscription_id", "struct(*) AS old"),
        "subscription_id",
        "left",
    ).selectExpr(
        "subscription_id",
        "status",
        *(f"{name} + coalesce(old.{name}, 0) AS {name}" for name in _COUNTERS),
        "coalesce(last_applied_at, old.last_applied_at) AS last_applied_at",
    )
