"""Incremental billing run on a persistent warehouse: apply purchases, then renewals, then expiries.

Each stage publishes its events and then consumes them. A stage is marked complete in the same
commit that applies its events, and publishing is idempotent, so a run can be interrupted at any
point and safely retried.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tenure.functions import utc
from tenure.functions.business import event_topic, coalesce_zero
from tenure.model.lifecycle import EXPIRY, RENEWAL
from tenure.model.tables import CHARGES, SUBSCRIPTIONS, Table
from tenure.operators import billing
from tenure.operators.consumer import consume_in_event_order
from tenure.operators.messages import is_valid
from tenure.operators.publishing import publish_events
from tenure.operators.skew import only_keys_of
from tenure.session import run_concurrently
from tenure.sources.exports import deduplicate_feed
from tenure.sources.scratch import materialize, scratch_scope
from tenure.sources.store import Commit, Snapshot, Store
from tenure.sources.topics import TOPIC_LOG

# Successful charges already processed by a billing run, whether or not their events were applied.
PROCESSED_CHARGES = Table("taken_charges", "charge_id bigint", key=("charge_id",))

# Events applied by billing runs.
BOOKINGS = Table(
    "billing_bookings",
    "run_at timestamp, subscription_id string, event_type string, amount_usd decimal(10,2)",
)

_ORDER = ("occurred_at", "type_rank", "source_id")


def run_billing(store: Store, charges: DataFrame, run_at: utc.TimestampLike) -> None:
    """Apply the unprocessed charges from before `run_at`, including late arrivals.

    Expiry depends only on the attempts for a subscription's next term, so an older successful charge
    does not keep it active. The run is a no-op if `run_at` is no later than that of a completed run.
    """

    def get_unprocessed_charges(snapshot: Snapshot) -> DataFrame:
        successful_charges = deduplicate_feed(
            charges.filter(
                utc.in_time_range("charged_at", None, run_at) & col("succeeded")
            ),
            CHARGES,
        )
        return successful_charges.join(
            snapshot.read(PROCESSED_CHARGES), "charge_id", "left_anti"
        )

    def purchases(snapshot: Snapshot) -> DataFrame:
        return billing.purchase_events(get_unprocessed_charges(snapshot))

    def renewals(snapshot: Snapshot) -> DataFrame:
        return billing.renewal_events(
            get_unprocessed_charges(snapshot), snapshot.read(SUBSCRIPTIONS)
        )

    def expiries(snapshot: Snapshot) -> DataFrame:
        subscriptions = snapshot.read(SUBSCRIPTIONS)
        attempts = billing.attempts_since_expiry(subscriptions, charges, run_at)
        return billing.expiry_events(subscriptions, attempts, run_at)

    _run_stage(store, run_at, purchases, CHARGES, "charge_id")
    _run_stage(store, run_at, renewals, CHARGES, "charge_id")
    _run_stage(store, run_at, expiries, SUBSCRIPTIONS, "subscription_id")


def billing_summary(snapshot: Snapshot) -> DataFrame:
    """Return each subscription with its renewal count, expiry count and total billed across all billing runs."""
    booking_totals = (
        snapshot.read(BOOKINGS)
        .groupBy(col("subscription_id").alias("id"))
        .agg(
            expr(f"count_if(event_type = '{RENEWAL}') AS renewals"),
            expr(f"count_if(event_type = '{EXPIRY}') AS expiries"),
            F.sum("amount_usd").alias("billed_usd"),
        )
    )
    subscriptions = snapshot.read(SUBSCRIPTIONS).select(
        "id", "plan", "status", "expires_at", "amount_usd"
    )
    summary = subscriptions.join(booking_totals, "id", "left").fillna(
        0, ["renewals", "expiries"]
    )
    return summary.withColumn("billed_usd", coalesce_zero("billed_usd"))


def _run_stage(
    store: Store,
    run_at: utc.TimestampLike,
    build_events: Callable[[Snapshot], DataFrame],
    source_table: Table,
    source_id_column: str,
) -> None:
    progress_key = f"billing:{build_events.__name__}"
    run_at_micros = utc.to_epoch_micros(run_at)
    if store.snapshot().progress(progress_key) >= run_at_micros:
        return
    with scratch_scope(store.spark):
        events = materialize(build_events(store.snapshot()))
        publish_events(store, events, source_table.name, source_id_column)
        with store.commit() as commit:
            steps = [lambda: _consume(commit, events, source_id_column, run_at)]
            if source_table is CHARGES:
                steps.append(lambda: commit.append(PROCESSED_CHARGES, events))
            run_concurrently(store.spark, *steps)
            commit.note_progress(progress_key, run_at_micros)


def _consume(
    commit: Commit, events: DataFrame, source_id_column: str, run_at: utc.TimestampLike
) -> None:
    published = events.filter(is_valid()).select(
        event_topic().alias("kafka_topic"),
        col("event_id").alias("message_id"),
        col(source_id_column).alias("source_id"),
    )
    records = materialize(
        only_keys_of(published, commit.read(TOPIC_LOG), TOPIC_LOG.key).join(
            published, list(TOPIC_LOG.key)
        )
    )

    def append_bookings(applied_events: DataFrame) -> None:
        commit.append(
            BOOKINGS, applied_events.withColumn("run_at", utc.timestamp_literal(run_at))
        )

    consume_in_event_order(commit, records, _ORDER, append_bookings)
