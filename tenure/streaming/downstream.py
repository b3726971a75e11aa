"""Streaming queries for downstream consumers: email notifications and live revenue totals."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when
from pyspark.sql.streaming import StreamingQuery

from tenure.functions import utc
from tenure.functions.business import SIGNED_AMOUNT_SQL
from tenure.model.lifecycle import (
    CHARGE_TYPES,
    EXPIRY,
    NEW_SUBSCRIPTION,
    REFUND,
    RENEWAL,
)
from tenure.model.tables import (
    ARRIVAL_ORDER,
    CUSTOMERS,
    POSITION_DDL,
    QUEUE_ORDER,
    Table,
)
from tenure.operators.messages import (
    decode_records,
    is_valid,
    filter_event_topics,
    validate_events,
)
from tenure.operators.skew import lookup_join, only_keys_of
from tenure.session import run_concurrently
from tenure.sources.exports import conform_to_schema
from tenure.sources.scratch import materialize
from tenure.sources.store import Commit, Store
from tenure.streaming.firsts import get_new_first_records
from tenure.streaming.runner import UNTIL_CAUGHT_UP, Trigger, write_to_store

NOTICES = Table(
    "outgoing_notices",
    "idempotency_key string, notice string, subscription_id string, email string, plan string, "
    "occurred_at timestamp, customer_id string, queued_at timestamp, event_id string",
    key=("idempotency_key",),
)

# Tracks which message contributes to the daily totals for each idempotency key.
COUNTED_PAYMENTS = Table(
    "counted_payments",
    f"idempotency_key string, {POSITION_DDL}, event_day date, event_type string, net_usd decimal(10,2)",
    key=("idempotency_key",),
)

DAILY_TOTALS = Table(
    "daily_totals",
    "event_day date, event_count bigint, new_usd decimal(20,2), renewal_usd decimal(20,2), "
    "refund_usd decimal(20,2), net_usd decimal(20,2)",
    key=("event_day",),
)


def filter_notifiable_events(events: DataFrame) -> DataFrame:
    return events.filter(col("event_type").isin(NEW_SUBSCRIPTION, EXPIRY))


def start_notifications(
    events: DataFrame, store: Store, checkpoint: str, trigger: Trigger = UNTIL_CAUGHT_UP
) -> StreamingQuery:
    """Queue one welcome notice per purchase and one notice per expiry. Does not send email.

    If the earliest event for a key arrives out of order, it updates the existing notice in place.
    """
    notice_sql = f"""CASE
        WHEN event_type = '{NEW_SUBSCRIPTION}' THEN 'welcome'
        WHEN auto_renew THEN 'charge_failed'
        ELSE 'auto_renew_off' END AS notice"""
    notices = (
        validate_events(filter_notifiable_events(events))
        .filter(is_valid())
        .selectExpr(
            *QUEUE_ORDER,
            "idempotency_key",
            notice_sql,
            "subscription_id",
            "customer_id",
            "plan",
            "occurred_at",
        )
    )

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        first_records = _deduplicate_batch(commit, NOTICES, batch, QUEUE_ORDER)
        customers = commit.read(
            CUSTOMERS,
            partial(
                only_keys_of, first_records.selectExpr("customer_id AS id"), keys=["id"]
            ),
        )
        _write_first_records(
            commit,
            NOTICES,
            lookup_join(
                first_records,
                customers.selectExpr("id AS customer_id", "email"),
                ["customer_id"],
            ),
        )

    return write_to_store(notices, store, checkpoint, trigger, write_batch)


def start_revenue(
    records: DataFrame,
    store: Store,
    checkpoint: str,
    trigger: Trigger = UNTIL_CAUGHT_UP,
) -> StreamingQuery:
    """Maintain charge and refund totals per UTC day, deduplicated by idempotency key.

    A late event updates the day on which it occurred, with no lateness limit. Records may arrive in
    any order: if an earlier message arrives for a key, the previously counted one is retracted.
    """
    payments = (
        decode_records(filter_event_topics(records))
        .filter(when(is_valid(), col("event_type")).isin(*CHARGE_TYPES, REFUND))
        .withColumns(
            {"event_day": utc.day("occurred_at"), "net_usd": expr(SIGNED_AMOUNT_SQL)}
        )
    )

    def write_batch(commit: Commit, batch: DataFrame) -> None:
        first_records = _deduplicate_batch(
            commit, COUNTED_PAYMENTS, batch, ARRIVAL_ORDER
        )
        run_concurrently(
            commit.spark,
            lambda: _write_first_records(commit, COUNTED_PAYMENTS, first_records),
            lambda: commit.upsert(
                DAILY_TOTALS,
                _compute_updated_totals(commit.read(DAILY_TOTALS), first_records),
            ),
        )

    return write_to_store(
        conform_to_schema(payments, COUNTED_PAYMENTS),
        store,
        checkpoint,
        trigger,
        write_batch,
    )


def _deduplicate_batch(
    commit: Commit, table: Table, batch: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    batch = materialize(batch)
    stored = commit.read(table, partial(only_keys_of, batch, keys=table.key))
    return materialize(get_new_first_records(batch, stored, table.key, order_by))


def _write_first_records(
    commit: Commit, table: Table, first_records: DataFrame
) -> None:
    commit.append(table, first_records.filter("displaced IS NULL"))
    if not (corrections := first_records.filter("displaced IS NOT NULL")).isEmpty():
        commit.upsert(table, corrections)


def _compute_updated_totals(totals: DataFrame, first_records: DataFrame) -> DataFrame:
    retractions = first_records.filter("displaced IS NOT NULL").selectExpr(
        "displaced.*", "-1L AS sign"
    )
    deltas = (
        first_records.selectExpr("* EXCEPT (displaced)", "1L AS sign")
        .unionByName(retractions)
        .selectExpr(
            "event_day",
            "sign AS event_count",
            f"sign * IF(event_type = '{NEW_SUBSCRIPTION}', net_usd, 0) AS new_usd",
            f"sign * IF(event_type = '{RENEWAL}', net_usd, 0) AS renewal_usd",
            f"sign * IF(event_type = '{REFUND}', -net_usd, 0) AS refund_usd",
            "sign * net_usd AS net_usd",
            "true AS changed",
        )
    )
    return (
        deltas.unionByName(totals, allowMissingColumns=True)
        .groupBy("event_day")
        .agg(
            *(F.sum(name).alias(name) for name in DAILY_TOTALS.columns[1:]),
            F.max("changed").alias("changed"),
        )
        .filter("changed")
    )
