"""Reference implementations of the reports built from audit trail payloads."""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise
from math import floor
from types import SimpleNamespace

from tests.brute_force.rules import (
    PLANS,
    STATUSES,
    group_by,
    last_non_null,
    parse_object,
    get_payload_field,
)
from tests.tables import at

_AS_OF = at("2025-01-01")


def _audit_rows(tables, *event_types):
    """Return audit rows sorted by id, optionally filtered by event type."""
    rows = (
        row
        for row in tables.lifecycle_events
        if not event_types or row.event_type in event_types
    )
    return sorted(rows, key=lambda row: row.id)


def _histories(tables, *event_types):
    return group_by(_audit_rows(tables, *event_types), lambda row: row.subscription_id)


def _week_start(moment):
    return moment.date() - timedelta(days=moment.weekday())


def _expiry(row):
    return get_payload_field(row, "expires_at") or get_payload_field(row, "new_expiry")


def _is_agent(actor):
    return actor is not None and (actor == "cs_agent" or actor.startswith("cs_agent:"))


def _month_index(row):
    """Return the row's creation month as a zero-based offset from January 2024."""
    return (row.created_at.year - 2024) * 12 + row.created_at.month - 1


def _sort_by_time(rows):
    return sorted(rows, key=lambda row: (row.created_at, row.id))


def plan_changes(tables):
    for subscription_id, rows in _histories(
        tables, "new_subscription", "renewal"
    ).items():
        for (_, old), (row, new) in pairwise(
            (row, get_payload_field(row, "plan"))
            for row in rows
            if get_payload_field(row, "plan")
        ):
            if old != new:
                direction = (
                    "upgrade" if PLANS.index(new) > PLANS.index(old) else "downgrade"
                )
                yield row.id, subscription_id, old, new, direction, row.created_at


def revenue_by_source(tables):
    purchases = _histories(tables, "new_subscription")
    sources = {
        subscription_id: get_payload_field(rows[0], "source") or "unknown"
        for subscription_id, rows in purchases.items()
    }
    activations = Counter(sources.values())
    net_revenue = Counter()
    for row in tables.txn_ledger:
        if row.status in ("success", "refunded"):
            net_revenue[sources.get(row.subscription_id, "unknown")] += (
                row.amount_usd or 0
            )
    return [
        (source, activations[source], net_revenue[source])
        for source in {*activations, *net_revenue}
    ]


def dunning_cohorts(tables):
    def cohort_key(row):
        return _week_start(row.created_at), get_payload_field(row, "plan") or "unknown"

    for key, rows in group_by(_audit_rows(tables, "renewal"), cohort_key).items():
        retried = sum(
            (get_payload_field(row, "renewal_attempt") or 1) > 1 for row in rows
        )
        yield *key, len(rows), retried, retried / len(rows)


def churn_attribution(tables):
    def classify_actor(actor):
        actor_types = {
            "user": "user",
            "customer": "user",
            "system": "system",
            "billing_system": "system",
            None: "system",
        }
        return "cs_agent" if _is_agent(actor) else actor_types.get(actor, "other")

    cancellations = _audit_rows(tables, "cancellation")
    groups = group_by(
        cancellations,
        lambda row: (
            get_payload_field(row, "reason") or "unknown",
            classify_actor(row.performed_by),
        ),
    )
    for key, rows in groups.items():
        yield *key, len(rows), len({row.subscription_id for row in rows}), len(
            rows
        ) / len(cancellations)


def expiry_cohorts(tables):
    def cohort_key(row):
        causes = {True: "payment_failed", False: "chose_not_to_renew", None: "unknown"}
        week = _week_start(get_payload_field(row, "expired_at") or row.created_at)
        return (
            week,
            get_payload_field(row, "plan") or "unknown",
            causes[get_payload_field(row, "auto_renew")],
        )

    cohorts = group_by(_audit_rows(tables, "expiry"), cohort_key)
    return [
        (*key, len({row.subscription_id for row in rows}))
        for key, rows in cohorts.items()
    ]


def refunds_by_agent(tables):
    recent_refunds = [
        row
        for row in _audit_rows(tables, "refund")
        if at("2024-12-02") <= row.created_at < _AS_OF
    ]
    for actor, rows in group_by(recent_refunds, lambda row: row.performed_by).items():
        if _is_agent(actor) and actor[9:]:
            refunded = sum(get_payload_field(row, "refund_amount") or 0 for row in rows)
            yield actor[9:], len(rows), refunded, max(row.created_at for row in rows)


def refund_eligibility(tables):
    start_times = {row.id: row.started_at for row in tables.subscriptions}
    for row in _audit_rows(tables, "cancellation"):
        start = start_times.get(row.subscription_id)
        if (
            _is_agent(row.performed_by)
            and start
            and start <= row.created_at <= start + timedelta(days=30)
        ):
            eligible = get_payload_field(row, "refund_eligible")
            yield row.id, row.subscription_id, start, row.created_at, eligible, not eligible


def end_cancelled_access(tables):
    effective_dates = {
        row.subscription_id: get_payload_field(row, "effective_date")
        for row in _audit_rows(tables, "cancellation")
    }
    for row in tables.subscriptions:
        if row.status == "cancelled":
            ends_at = effective_dates.get(row.id) or row.expires_at
            yield row.id, row.customer_id, ends_at, ends_at <= _AS_OF


def reconcile_warehouse(tables):
    histories = _histories(tables)
    ledger_counts = Counter(
        row.subscription_id for row in tables.txn_ledger if row.status != "failed"
    )
    for stored in tables.subscriptions:
        rows = histories[stored.id]
        status = last_non_null(row.new_status for row in rows)
        expiry = last_non_null(map(_expiry, rows))
        if (stored.status, stored.expires_at, ledger_counts[stored.id]) != (
            status,
            expiry,
            len(rows),
        ):
            yield stored.id, stored.status, status, stored.expires_at, expiry, len(
                rows
            ), ledger_counts[stored.id]


def reconcile_refunds(tables):
    charges = {
        row.id: row.amount_usd
        for row in tables.txn_ledger
        if row.event_type in ("new_subscription", "renewal")
        and row.status == "success"
        and (row.amount_usd or 0) > 0
    }
    refunded = Counter()
    for row in _audit_rows(tables, "refund"):
        raw_txn_id, refund, original = (
            get_payload_field(row, n)
            for n in ("transaction_id", "refund_amount", "original_amount")
        )
        txn_id = None if raw_txn_id is None else raw_txn_id.lower()
        charge = charges.get(txn_id)
        refunded[txn_id] += refund or 0
        if None in (txn_id, refund, original):
            finding = "unreadable"
        elif charge is None:
            finding = "no_charge"
        elif charge != original:
            finding = "original_differs"
        else:
            finding = "over_refunded" if refunded[txn_id] > charge else "ok"
        yield row.id, txn_id, refund, charge, (
            None if txn_id is None else refunded[txn_id]
        ), finding


def expiry_chains(tables):
    for subscription_id, rows in _histories(tables).items():
        latest_by_expiry = {}
        for row in filter(_expiry, rows):
            parent, root, depth = latest_by_expiry.get(
                get_payload_field(row, "previous_expiry"), (None, row.id, -1)
            )
            latest_by_expiry[_expiry(row)] = (row.id, root, depth + 1)
            yield row.id, subscription_id, parent, root, depth + 1


def subscriptions_as_of(tables):
    events_to_date = _sort_by_time(
        row for row in tables.lifecycle_events if row.created_at < at("2024-07-01")
    )
    for subscription_id, rows in group_by(
        events_to_date, lambda row: row.subscription_id
    ).items():
        charges = [
            row for row in rows if row.event_type in ("new_subscription", "renewal")
        ]
        terms = [
            last_non_null(get_payload_field(row, name) for row in charges)
            for name in ("plan", "amount_usd")
        ]
        yield subscription_id, last_non_null(
            row.new_status for row in rows
        ), *terms, last_non_null(map(_expiry, rows)), rows[-1].created_at


def revenue_recognition(tables):
    charges, latest_charges, seen_keys = [], {}, set()
    for row in _sort_by_time(tables.lifecycle_events):
        refund = get_payload_field(row, "refund_amount")
        start = get_payload_field(row, "previous_expiry")
        end = _expiry(row)
        charge_key = (
            row.subscription_id,
            get_payload_field(row, "amount_usd")
            or get_payload_field(row, "original_amount"),
        )
        dedup_key = (
            charge_key,
            start,
            end,
            refund,
            refund and str(parse_object(row.event_payload).get("idempotency_key")),
        )
        if dedup_key in seen_keys or not (refund or charge_key[1] and end):
            continue
        seen_keys.add(dedup_key)
        if not refund or charge_key not in latest_charges:
            billed_at = row.created_at
            terms = {
                "amount": 0 if refund else charge_key[1],
                "start": start or billed_at,
                "end": end or billed_at,
            }
            latest_charges[charge_key] = SimpleNamespace(
                billed_at=billed_at, refunds=[], **terms
            )
            charges.append(latest_charges[charge_key])
        if refund:
            latest_charges[charge_key].refunds.append((row.created_at, refund))

    def totals_before(cutoff):
        totals = Counter()
        microsecond = timedelta(microseconds=1)
        for c in (charge for charge in charges if charge.billed_at < cutoff):
            elapsed = max((cutoff - c.start) // microsecond, 0)
            term = max((c.end - c.start) // microsecond, 1)
            earned_fraction = 1 if cutoff >= c.end else Fraction(elapsed, term)
            refunded = sum(
                amount for refunded_at, amount in c.refunds if refunded_at < cutoff
            )
            earned = min(
                Decimal(floor(int(c.amount * 100) * earned_fraction + Fraction(1, 2)))
                / 100,
                c.amount - refunded,
            )
            totals.update(
                billed=c.amount,
                refunded=refunded,
                earned=earned,
                deferred=c.amount - refunded - earned,
            )
        return totals

    for month_start, month_end in pairwise(
        [*(at(f"2024-{month:02}-01") for month in range(1, 13)), _AS_OF]
    ):
        opening, closing = totals_before(month_start), totals_before(month_end)
        movements = (
            closing[name] - opening[name] for name in ("billed", "refunded", "earned")
        )
        yield month_start.date(), *movements, closing["deferred"]


def protection_periods(tables):
    high_date, intervals = at("9999-12-31"), []
    for rows in _histories(
        tables, "new_subscription", "renewal", "extension", "cancellation", "expiry"
    ).values():
        for row, next_row in pairwise([*_sort_by_time(rows), None]):
            end = next_row.created_at if next_row else high_date
            if row.event_type in ("cancellation", "expiry"):
                end = min(
                    end, get_payload_field(row, "effective_date") or row.created_at
                )
            if end > row.created_at:
                intervals.append(
                    (row.customer_id, row.created_at, end, row.subscription_id)
                )
    for customer_id, customer_intervals in group_by(
        sorted(intervals), lambda interval: interval[0]
    ).items():
        periods = []
        for _, start, end, subscription_id in customer_intervals:
            if not periods or start > periods[-1].end:
                periods.append(
                    SimpleNamespace(start=start, end=end, subscriptions=set())
                )
            periods[-1].end = max(periods[-1].end, end)
            periods[-1].subscriptions.add(subscription_id)
        for previous, period in pairwise([None, *periods]):
            period_end = None if period.end == high_date else period.end
            yield customer_id, period.start, period_end, len(
                period.subscriptions
            ), previous and previous.end


def mrr_movements(tables):
    bridge = [Counter() for _ in range(12)]
    for rows in _histories(tables).values():
        changes = [
            (_month_index(row), row.new_status, get_payload_field(row, "amount_usd"))
            for row in _sort_by_time(rows)
        ]
        previous_mrr, had_mrr = 0, False
        for month in range(min(changes[0][0], 0), 12):
            history = [change for change in changes if change[0] <= month]
            mrr = (
                (last_non_null(c[2] for c in history) or 0)
                if last_non_null(c[1] for c in history) == "active"
                else 0
            )
            if previous_mrr == 0:
                movement = "reactivated" if had_mrr else "new"
            else:
                movement = (
                    "churned"
                    if mrr == 0
                    else "expansion" if mrr > previous_mrr else "contraction"
                )
            if month >= 0:
                bridge[month].update(
                    {
                        "opening": previous_mrr,
                        movement: abs(mrr - previous_mrr),
                        "closing": mrr,
                    }
                )
            previous_mrr, had_mrr = mrr, had_mrr or mrr > 0
    columns = (
        "opening",
        "new",
        "reactivated",
        "expansion",
        "contraction",
        "churned",
        "closing",
    )
    return [
        (date(2024, month + 1, 1), *(totals[name] for name in columns))
        for month, totals in enumerate(bridge)
    ]


def status_forecast(tables):
    transitions = {status: Counter() for status in STATUSES}
    for rows in _histories(tables).values():
        rows = [row for row in _sort_by_time(rows) if row.new_status in STATUSES]
        month_end_statuses = [
            last_non_null(row.new_status for row in rows if _month_index(row) <= month)
            for month in range(12)
        ]
        for old, new in pairwise(filter(None, month_end_statuses)):
            transitions[old][new] += 1
    transitions = {
        status: observed or Counter([status])
        for status, observed in transitions.items()
    }
    counts = Counter(row.status for row in tables.subscriptions)
    for month in range(25):
        yield from ((month, status, float(counts[status])) for status in STATUSES)
        counts = {
            new: sum(
                counts[old] * transitions[old][new] / transitions[old].total()
                for old in STATUSES
            )
            for new in STATUSES
        }
