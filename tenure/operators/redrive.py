"""Retry dead letters in multiple passes, since applying one can unblock another."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, max_by

from tenure.model.lifecycle import APPLIED, DUPLICATE, ILLEGAL, INVALID
from tenure.model.tables import DEAD_LETTERS, LEDGER, SUBSCRIPTIONS, AUDIT_TRAIL, Table
from tenure.operators.effects import changed_subscriptions, ledger_rows, trail_rows
from tenure.operators.messages import decode_records, is_valid
from tenure.operators.ordered import with_serial_ids
from tenure.operators.replay import opening_statuses, replay, same_rows
from tenure.operators.skew import lookup_join, only_keys_of
from tenure.session import run_concurrently
from tenure.sources.scratch import materialize
from tenure.sources.store import Commit

STUCK = "stuck"

# Outcome of each dead letter that was unresolved at the start of the latest redrive.
REDRIVE_REPORT = Table(
    "redrive_report", "id bigint, outcome string, pass_no int", key=("id",)
)

_KEY = ["idempotency_key"]
_ORDER = ("pass_no", "letter_id")


def redrive(commit: Commit) -> None:
    """Retry unresolved dead letters, marking each resolved or incrementing its retry count.

    Dead letters are processed in id order without comparing event times. They do not store their
    source partition and offset, so their ledger rows have no Kafka position.
    """
    unresolved = commit.read(DEAD_LETTERS).filter("resolved IS NOT TRUE")
    records = unresolved.selectExpr(
        "id AS letter_id",
        "binary(event_payload) AS record_value",
        "source_topic AS kafka_topic",
        "created_at AS arrived_at",
    )
    dead_letters = materialize(
        decode_records(records, identity=["letter_id"]).drop("record_value")
    )
    subscriptions = commit.read(SUBSCRIPTIONS)
    resolved = resolve_in_passes(
        dead_letters.filter(is_valid()),
        opening_statuses(subscriptions),
        commit.read(LEDGER),
    )
    outcomes = materialize(
        dead_letters.join(resolved, "letter_id", "left").withColumn(
            "outcome",
            expr(
                f"coalesce(outcome, IF(error_reason IS NULL, '{STUCK}', '{INVALID}'))"
            ),
        )
    )

    report = outcomes.selectExpr("letter_id AS id", "outcome", "pass_no")
    updated = unresolved.join(report, "id").withColumns(
        {
            "resolved": expr("pass_no IS NOT NULL"),
            "retry_count": expr(
                "IF(pass_no IS NULL, try_add(coalesce(retry_count, 0), 1), retry_count)"
            ),
        }
    )
    applied = outcomes.filter(f"outcome = '{APPLIED}'").withColumns(
        dict.fromkeys(
            ("kafka_topic", "kafka_partition", "kafka_offset"), lit(None).cast("string")
        )
    )
    run_concurrently(
        commit.spark,
        lambda: commit.append(
            AUDIT_TRAIL,
            trail_rows(with_serial_ids(applied, _ORDER, commit.highest(AUDIT_TRAIL))),
        ),
        lambda: commit.upsert(
            SUBSCRIPTIONS, changed_subscriptions(subscriptions, applied, _ORDER)
        ),
        lambda: commit.append(LEDGER, ledger_rows(applied)),
        lambda: commit.upsert(DEAD_LETTERS, updated),
        lambda: commit.replace(REDRIVE_REPORT, report),
    )


def resolve_in_passes(
    dead_letters: DataFrame, statuses: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the dead letters that resolve as applied or duplicate, with their outcome and `pass_no`.

    The state machine bounds the number of passes regardless of input size: two consume all
    purchases and extensions, a third all renewals, and the rest cannot reactivate a subscription.
    """
    dead_letters = dead_letters.select(
        "letter_id", "subscription_id", "event_type", "idempotency_key", "occurred_at"
    )
    shared_keys = (
        dead_letters.groupBy(*_KEY)
        .agg(expr("min(subscription_id) != max(subscription_id) AS shared"))
        .filter("shared")
    )
    has_conflicts = not shared_keys.isEmpty()
    used_keys = only_keys_of(dead_letters, ledger.select(*_KEY), _KEY).distinct()

    pass_results = []
    while True:
        duplicate_keys = used_keys.withColumn("refusal", lit(DUPLICATE))
        flagged = lookup_join(dead_letters, duplicate_keys, _KEY)
        replayed = (
            _replay_pass_with_conflicts(flagged, statuses, shared_keys)
            if has_conflicts
            else _replay_pass(flagged, statuses)
        )
        pass_results.append(replayed.withColumn("pass_no", lit(len(pass_results) + 1)))
        used_keys = replayed.filter(f"outcome = '{APPLIED}'").select(*_KEY)
        if used_keys.isEmpty():
            resolved = reduce(DataFrame.unionByName, pass_results).filter(
                f"outcome != '{ILLEGAL}'"
            )
            return resolved.select(*_ORDER, "outcome", "status_before", "status_after")
        dead_letters = replayed.filter(f"outcome = '{ILLEGAL}'").select(
            *dead_letters.columns
        )
        statuses = replayed.groupBy("subscription_id").agg(
            max_by("status_after", "letter_id").alias("status")
        )


def _replay_pass(dead_letters: DataFrame, statuses: DataFrame) -> DataFrame:
    return materialize(replay(dead_letters, ["letter_id"], statuses))


def _replay_pass_with_conflicts(
    dead_letters: DataFrame, statuses: DataFrame, shared_keys: DataFrame
) -> DataFrame:
    """Run one pass in which several subscriptions share an idempotency key.

    Subscriptions are replayed independently, so the pass iterates to a fixed point, each time marking
    dead letters after a key's first applied one as duplicates. Every iteration corrects the lowest
    id with a wrong outcome, so this converges to the result of sequential processing.
    """

    def get_first_applied(replayed: DataFrame) -> DataFrame:
        applied = replayed.filter(f"outcome = '{APPLIED}'").join(
            shared_keys, _KEY, "left_semi"
        )
        return applied.groupBy(*_KEY).agg(F.min("letter_id").alias("winner"))

    rejection_reason = expr(f"IF(letter_id > winner, '{DUPLICATE}', refusal)")
    first_applied = get_first_applied(_replay_pass(dead_letters, statuses))
    while True:
        replayed = _replay_pass(
            lookup_join(dead_letters, first_applied, _KEY).withColumn(
                "refusal", rejection_reason
            ),
            statuses,
        )
        if same_rows(first_applied, get_first_applied(replayed)):
            return replayed
        first_applied = get_first_applied(replayed)
