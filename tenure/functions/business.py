"""Row-level business rules for status transitions, plans, topics, actors and amounts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, expr, lit, translate, when

from tenure.functions.literals import (
    case_sql,
    list_sql,
    literal_sql,
    map_values,
    map_values_sql,
)
from tenure.model.events import DEAD_LETTER_SUFFIX, EVENT_TOPICS, LIST_PRICES, PLANS
from tenure.model.lifecycle import CHARGE_TYPES, EVENT_TYPES, TRANSITIONS
from tenure.model.tables import SETTLED_STATUSES

TOTAL_TYPE = "decimal(20,2)"
UNKNOWN = "unknown"

# Signed amount of a valid event: negative for refunds, null for non-monetary event types.
SIGNED_AMOUNT_SQL = "coalesce(amount_usd, -refund_amount)"

_AGENT = "cs_agent"
_AGENT_PREFIX = "cs_agent:"

# Maps the actor names that producers send without an id to their actor kind.
_ACTOR_KINDS = {
    "user": "user",
    "customer": "user",
    "system": "system",
    "billing_system": "system",
    _AGENT: _AGENT,
}


def next_status(status: str, event_type: str = "event_type") -> Column:
    """Return the status after applying an event to `status` (null if new), or null for an invalid transition."""
    branches = {}
    for name, transitions in TRANSITIONS.items():
        from_existing = map_values_sql(
            status, {old: new for old, new in transitions.items() if old is not None}
        )
        branches[name] = (
            f"IF({status} IS NULL, {literal_sql(transitions.get(None))}, {from_existing})"
        )
    return expr(case_sql(event_type, branches))


def invalid_transition_reason(status: str) -> Column:
    return expr(
        f"concat('no transition from ', coalesce({status}, 'no status'), ' on ', event_type)"
    )


def type_rank() -> Column:
    """Return the 1-based rank of `event_type` in lifecycle order. Unknown types rank last."""
    ranks = {name: rank for rank, name in enumerate(EVENT_TYPES, start=1)}
    return map_values("event_type", ranks, len(ranks) + 1)


def event_topic() -> Column:
    """Return the topic for `event_type`, or null for an unknown type."""
    return map_values("event_type", dict(zip(EVENT_TYPES, EVENT_TOPICS)))


def dead_letter_topic(topic: str | Column) -> Column:
    return concat(topic, lit(DEAD_LETTER_SUFFIX))


def plan_tier(plan: str = "plan") -> Column:
    return map_values(plan, {name: tier for tier, name in enumerate(PLANS)})


def list_price() -> Column:
    return map_values("plan", LIST_PRICES).cast("decimal(10,2)")


def event_actor() -> Column:
    """Return the actor that performed an event, defaulting to `system` for types without one."""
    return expr("coalesce(cancelled_by, initiated_by, extended_by, 'system')")


def agent_actor(agent_id_col: str = "agent_id") -> Column:
    return concat(lit(_AGENT_PREFIX), agent_id_col)


def actor_kind(actor: str = "performed_by") -> Column:
    """Classify an actor as user, system, cs_agent or other. A null actor is treated as system."""
    kind_by_name = map_values_sql(f"coalesce({actor}, 'system')", _ACTOR_KINDS, "other")
    return expr(
        f"IF(startswith({actor}, '{_AGENT_PREFIX}'), '{_AGENT}', {kind_by_name})"
    )


def is_agent(actor: str = "performed_by") -> Column:
    return expr(f"{actor} = '{_AGENT}' OR startswith({actor}, '{_AGENT_PREFIX}')")


def has_agent_id(actor: str = "performed_by") -> Column:
    """Check whether the actor is a customer service agent with an id. Supports predicate pushdown."""
    return expr(
        f"startswith({actor}, '{_AGENT_PREFIX}') AND {actor} != '{_AGENT_PREFIX}'"
    )


def agent_id(actor: str = "performed_by") -> Column:
    return when(has_agent_id(actor), expr(f"substr({actor}, {len(_AGENT_PREFIX) + 1})"))


def is_settled() -> Column:
    """Check whether a ledger row is settled, meaning the funds were transferred."""
    return expr(f"status IN ({list_sql(SETTLED_STATUSES)})")


def is_charge() -> Column:
    """Check whether a ledger row is a successful payment."""
    return expr(
        f"event_type IN ({list_sql(CHARGE_TYPES)}) AND status = 'success' AND amount_usd > 0"
    )


def coalesce_zero(amount: str | Column) -> Column:
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def total(amount: str | Column) -> Column:
    """Aggregate amounts into an exact decimal sum, or 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def coalesce_unknown(column: str) -> Column:
    return coalesce(column, lit(UNKNOWN))


def first_failed_check(checks: Mapping[str, str]) -> Column:
    """Return the label of the first SQL condition that is false or null, or null if all pass."""
    clauses = (
        f"WHEN ({condition}) IS NOT TRUE THEN {literal_sql(label)}"
        for label, condition in checks.items()
    )
    return expr(f"CASE {' '.join(clauses)} END")


def lower_hex(binary_col: str) -> Column:
    return translate(F.hex(binary_col), "ABCDEF", "abcdef")
