"""Revenue recognition over each charge's service term, net of refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, when

from tenure.functions import utc
from tenure.functions.business import total
from tenure.model.lifecycle import CHARGE_TYPES, REFUND
from tenure.operators.messages import with_payload
from tenure.operators.ordered import running_max, with_running

_MEASURES = ("billed_usd", "refunded_usd", "earned_usd", "deferred_usd")


def revenue_recognition(audit_trail: DataFrame, year: int) -> DataFrame:
    """Compute billed, refunded, earned and deferred revenue for all twelve months of a year.

    A charge is recognized straight-line over its term, but not before it is billed. A refund first
    reduces deferred revenue, then reverses earned revenue. In every month, billed minus refunded
    therefore equals earned plus the change in deferred. Rounding applies to cumulative earned revenue
    at each month end rather than to monthly amounts, so rounding errors do not accumulate.
    """
    booked_month = utc.month_index("booked_at", year)
    cumulative_refunds = (
        total(when(booked_month < month_index, col("refund_amount")))
        for month_index in range(13)
    )
    charges = (
        _match_to_charges(audit_trail)
        .groupBy("subscription_id", "price", "charge")
        .agg(array(*cumulative_refunds).alias("refunded"))
    )

    def build_cumulative_exprs(month_index: str) -> dict[str, str]:
        """Build SQL expressions for a charge's cumulative totals at the start of the given month."""
        cutoff = f"unix_date(add_months(make_date({year:d}, 1, 1), {month_index})) * {utc.MICROS_PER_DAY}"
        elapsed, duration = (
            f"({end} - unix_micros(charge.starts_at))"
            for end in (cutoff, "unix_micros(charge.ends_at)")
        )
        prorated = f"""CASE
            WHEN unix_micros(charge.ends_at) <= {cutoff} THEN price
            WHEN {elapsed} > 0 THEN ((price * 200 * {elapsed} + {duration}) div (2 * {duration})) * 0.01
            ELSE 0 END"""
        billed = f"IF(unix_micros(charge.booked_at) < {cutoff}, price, 0)"
        net_billed = f"{billed} - refunded[{month_index}]"
        earned = f"least({prorated}, {net_billed})"
        return dict(
            zip(
                _MEASURES,
                (
                    billed,
                    f"refunded[{month_index}]",
                    earned,
                    f"{net_billed} - {earned}",
                ),
            )
        )

    opening = build_cumulative_exprs("month") | {"deferred_usd": "0"}
    closing = build_cumulative_exprs("month + 1")
    months_expr = "explode(sequence(0, 11)) AS month"
    return (
        charges.selectExpr("*", months_expr)
        .selectExpr(
            "month",
            *(f"({closing[name]}) - ({opening[name]}) AS {name}" for name in _MEASURES),
        )
        .unionByName(
            audit_trail.sparkSession.sql(f"SELECT {months_expr}"),
            allowMissingColumns=True,
        )
        .groupBy(utc.month_from_index("month", year).alias("month_start"))
        .agg(*(total(name).alias(name) for name in _MEASURES))
    )


def _match_to_charges(audit_trail: DataFrame) -> DataFrame:
    """Return deduplicated charges and refunds, each with its associated `charge`.

    A refund matches the subscription's latest preceding charge of the same price, if any. Audit rows
    are duplicates if they share a subscription, amounts, term and, for refunds, idempotency key.
    """
    fields = (
        "amount_usd",
        "expires_at",
        "previous_expiry",
        "new_expiry",
        "refund_amount",
        "original_amount",
    )
    refund_key = f"IF(event_type = '{REFUND}', get_json_object(event_payload, '$.idempotency_key'), NULL) AS refund_key"
    entries = (
        with_payload(
            audit_trail.filter(col("event_type").isin(*CHARGE_TYPES, REFUND)), *fields
        )
        .groupBy(
            "subscription_id",
            coalesce("amount_usd", "original_amount").alias("price"),
            coalesce("expires_at", "new_expiry").alias("ends_at"),
            "previous_expiry",
            "refund_amount",
            expr(refund_key),
        )
        .agg(F.min("created_at").alias("booked_at"), F.min("id").alias("id"))
        .filter(
            "refund_amount IS NOT NULL OR (price IS NOT NULL AND ends_at IS NOT NULL)"
        )
    )
    term_expr = "struct(booked_at, id, coalesce(previous_expiry, booked_at) AS starts_at, ends_at)"
    entries = entries.selectExpr(
        "*", f"IF(refund_amount IS NULL, {term_expr}, NULL) AS term"
    )
    return with_running(
        entries,
        ["subscription_id", "price"],
        ["booked_at", "id"],
        charge=running_max("term"),
    )
