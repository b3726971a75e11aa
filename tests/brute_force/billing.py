"""Reference implementations of the jobs that process billing charges chronologically."""

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from types import SimpleNamespace

from tests.brute_force import rules
from tests.brute_force.records import _apply_events_to_subscriptions
from tests.brute_force.rules import PLANS, group_by, pick
from tests.tables import at

_LIST_PRICES = dict(zip(PLANS, map(Decimal, ("4.99", "9.99", "29.99"))))


def _sorted_charges(tables, kind):
    charges = (row for row in tables.billing_charges if row.charge_kind == kind)
    return sorted(charges, key=lambda row: (row.charged_at, row.charge_id))


def _amount(charge):
    return (
        _LIST_PRICES.get(charge.plan, 0)
        if charge.amount_usd is None
        else charge.amount_usd
    )


def _attempt(charge):
    return 1 if charge.attempt is None else charge.attempt


def _is_billable(charge):
    return (
        charge.succeeded
        and charge.plan in PLANS
        and _amount(charge) > 0
        and (charge.term_days or 0) > 0
    )


def _make_event(event_type, subscription_id, customer_id, occurred_at, **fields):
    return SimpleNamespace(
        event_type=event_type,
        subscription_id=rules.uuid(subscription_id),
        customer_id=rules.uuid(customer_id),
        occurred_at=occurred_at,
        idempotency_key=rules.day_key(subscription_id, event_type, occurred_at),
        **fields,
    )


def _purchase_events(charges):
    for c in charges:
        if _is_billable(c) and c.source in (
            None,
            "web",
            "mobile",
            "cs_portal",
            "partner",
        ):
            payload = {
                "plan": c.plan,
                "amount_usd": _amount(c),
                "auto_renew": c.auto_renew is not False,
            }
            envelope = (
                "new_subscription",
                rules.uuid(c.subscription_id),
                c.customer_id,
                c.charged_at,
            )
            yield _make_event(
                *envelope,
                expires_at=c.charged_at + timedelta(days=c.term_days),
                **payload,
            )


def _renewal_events(charges, subscriptions):
    expiries = {key: row.expires_at for key, row in subscriptions.items()}
    valid_charges = [
        c
        for c in charges
        if _is_billable(c) and _attempt(c) > 0 and c.subscription_id in subscriptions
    ]
    for c, *_ in group_by(
        valid_charges, lambda charge: (charge.subscription_id, charge.charged_at.date())
    ).values():
        expiries[c.subscription_id] += timedelta(days=c.term_days)
        payload = {
            "plan": c.plan,
            "amount_usd": _amount(c),
            "new_expiry": expiries[c.subscription_id],
        }
        yield _make_event(
            "renewal",
            c.subscription_id,
            subscriptions[c.subscription_id].customer_id,
            c.charged_at,
            **payload,
        )


def _expiry_events(charges, subscriptions, now):
    by_subscription = group_by(charges, lambda charge: charge.subscription_id)
    for row in subscriptions.values():
        attempts = [
            c for c in by_subscription[row.id] if row.expires_at <= c.charged_at < now
        ]
        retries_exhausted = any(
            c.succeeded is False and (c.attempt or 0) >= 3 for c in attempts
        )
        should_expire = not row.auto_renew or (
            retries_exhausted and not any(c.succeeded for c in attempts)
        )
        if (
            row.status in ("active", "pending_renewal")
            and row.expires_at <= now
            and should_expire
            and row.plan in PLANS
        ):
            yield _make_event("expiry", row.id, row.customer_id, now)


def run_billing_cycle(tables):
    subscriptions = {row.id: row for row in tables.subscriptions}
    applied_keys = {row.idempotency_key for row in tables.txn_ledger}
    totals_by_subscription = defaultdict(Counter)

    def apply_events(events):
        valid = [
            event for event in events if event.subscription_id and event.customer_id
        ]
        replayed = rules.replay(
            valid, {key: row.status for key, row in subscriptions.items()}, applied_keys
        )
        applied = [event for event in replayed if event.outcome == "applied"]
        updated = _apply_events_to_subscriptions(
            SimpleNamespace(subscriptions=subscriptions.values()), applied
        )
        subscriptions.update({row.id: row for row in updated})
        for event in applied:
            applied_keys.add(event.idempotency_key)
            totals_by_subscription[event.subscription_id].update(
                {event.event_type: 1, "usd": getattr(event, "amount_usd", 0)}
            )

    last_run_at = at("0001-01-01")
    for now in map(at, ("2025-01-15", "2025-02-01", "2025-03-01")):
        apply_events(
            _purchase_events(
                c
                for c in _sorted_charges(tables, "purchase")
                if last_run_at <= c.charged_at < now
            )
        )
        apply_events(
            _renewal_events(
                (
                    c
                    for c in _sorted_charges(tables, "renewal")
                    if last_run_at <= c.charged_at < now
                ),
                subscriptions,
            )
        )
        apply_events(
            _expiry_events(_sorted_charges(tables, "renewal"), subscriptions, now)
        )
        last_run_at = now
    for row in subscriptions.values():
        totals = totals_by_subscription[row.id]
        yield *pick(row, "id plan status expires_at amount_usd"), totals[
            "renewal"
        ], totals["expiry"], totals["usd"]


def dunning_recovery(tables):
    cases, open_cases = [], {}
    for charge in _sorted_charges(tables, "renewal"):
        if charge.succeeded is None:
            continue
        case = open_cases.pop(charge.subscription_id, None)
        if not case or _attempt(charge) < _attempt(case[-1]) + charge.succeeded:
            if charge.succeeded:
                continue
            cases.append(case := [])
        case.append(charge)
        if not charge.succeeded:
            open_cases[charge.subscription_id] = case

    for method, method_cases in group_by(
        cases, lambda case: case[0].payment_method
    ).items():
        cumulative_recovered = 0
        for attempt in sorted(
            {_attempt(charge) for case in method_cases for charge in case}
        ):
            attempted_cases = [
                case for case in method_cases if attempt in map(_attempt, case)
            ]
            final_charges = [
                case[-1] for case in attempted_cases if _attempt(case[-1]) == attempt
            ]
            paid_amounts = [
                _amount(charge) for charge in final_charges if charge.succeeded
            ]
            cumulative_recovered += len(paid_amounts)
            at_risk_usd = sum(_amount(case[0]) for case in attempted_cases)
            rates = len(paid_amounts) / len(
                attempted_cases
            ), cumulative_recovered / len(method_cases)
            yield method, attempt, len(attempted_cases), at_risk_usd, len(
                paid_amounts
            ), len(final_charges) - len(paid_amounts), sum(paid_amounts), *rates
