"""Subscription time series reconstructed from the audit trail.

Each series first aggregates the audit trail to one row per subscription and day or month, so window
partitions are bounded by the number of periods even for a hot key. It then sums the deltas between
those rows, which avoids generating a row per subscription for periods with no activity.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    greatest,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)

from tenure.functions import utc
from tenure.functions.business import total
from tenure.functions.literals import literal_sql
from tenure.model.lifecycle import ACTIVE, EXPIRY, STATUSES
from tenure.operators.messages import with_payload

_MONTHS = 12


def subscriptions_as_of(audit_trail: DataFrame, as_of: utc.TimestampLike) -> DataFrame:
    """Reconstruct each subscription's status, plan, price and expiry from audit events strictly before `as_of`."""
    prior_events = audit_trail.filter(utc.in_time_range("created_at", None, as_of))
    return (
        with_payload(prior_events, "plan", "amount_usd", "expires_at", "new_expiry")
        .groupBy("subscription_id")
        .agg(
            _latest_non_null("new_status").alias("status"),
            _latest_non_null(f"IF(event_type = '{EXPIRY}', NULL, plan)").alias("plan"),
            _latest_non_null("amount_usd").alias("amount_usd"),
            _latest_non_null("coalesce(expires_at, new_expiry)").alias("expires_at"),
            F.max("created_at").alias("last_event_at"),
        )
    )


def daily_status_counts(audit_trail: DataFrame, year: int) -> DataFrame:
    """Count subscriptions by status at the end of each day of a year."""
    day = greatest(utc.day("created_at"), lit(date(year, 1, 1)))
    deltas = (
        _closing_statuses(audit_trail, year, day)
        .withColumn("status_before", lag("status").over(_by_period()))
        .filter("status IS DISTINCT FROM status_before")
        .selectExpr(
            "period", "stack(2, status, 1, status_before, -1) AS (status, change)"
        )
        .filter("status IS NOT NULL")
        .groupBy("period", "status")
        .agg(F.sum("change").alias("change"))
    )
    return (
        deltas.withColumn(
            "report_day", explode(sequence("period", lit(date(year, 12, 31))))
        )
        .groupBy("report_day", "status")
        .agg(F.sum("change").alias("subscription_count"))
        .filter("subscription_count > 0")
    )


def mrr_movements(audit_trail: DataFrame, year: int) -> DataFrame:
    """Compute the bridge from opening to closing monthly recurring revenue (MRR) for each month of a year."""
    monthly_states = (
        with_payload(_filter_through_year(audit_trail, year), "amount_usd")
        .groupBy("subscription_id", utc.month_index("created_at", year).alias("period"))
        .agg(
            _latest_non_null("new_status").alias("status"),
            _latest_non_null("amount_usd").alias("amount"),
        )
    )
    window = _by_period()
    status, amount = (
        last(name, ignorenulls=True).over(window) for name in ("status", "amount")
    )
    movement = """CASE
        WHEN mrr_before = 0 THEN IF(peak_before > 0, 'reactivated', 'new')
        WHEN mrr = 0 THEN 'churned'
        ELSE IF(mrr > mrr_before, 'expansion', 'contraction') END"""
    deltas = (
        monthly_states.withColumn(
            "mrr", coalesce(when(status == ACTIVE, amount), lit(0))
        )
        .withColumns(
            {
                "mrr_before": lag("mrr", default=0).over(window),
                "peak_before": F.max("mrr").over(
                    window.rowsBetween(Window.unboundedPreceding, -1)
                ),
            }
        )
        .filter("mrr != mrr_before")
        .groupBy("period", expr(movement).alias("movement"))
        .agg(expr("sum(mrr - mrr_before) AS change"))
    )

    # Each delta applies to its own month and all later ones. The placeholder row ensures every month appears.
    placeholder_row = audit_trail.sparkSession.sql("SELECT 0 AS period")
    deltas_by_month = deltas.unionByName(
        placeholder_row, allowMissingColumns=True
    ).selectExpr("*", f"explode(sequence(greatest(period, 0), {_MONTHS - 1})) AS month")
    movement_totals = (
        total(
            expr(f"IF(period = month AND movement = '{name}', abs(change), NULL)")
        ).alias(f"{name}_usd")
        for name in ("new", "reactivated", "expansion", "contraction", "churned")
    )
    return deltas_by_month.groupBy(
        utc.month_from_index("month", year).alias("month_start")
    ).agg(
        total(expr("IF(period < month, change, NULL)")).alias("opening_usd"),
        *movement_totals,
        total("change").alias("closing_usd"),
    )


def cohort_retention(
    subscriptions: DataFrame, audit_trail: DataFrame, year: int
) -> DataFrame:
    """Compute the share of each monthly start cohort of a year that is active at each subsequent month end."""
    cohort_members = subscriptions.filter(
        utc.in_time_range("started_at", date(year, 1, 1), date(year + 1, 1, 1))
    ).select(
        col("id").alias("subscription_id"),
        utc.month_index("started_at", year).alias("cohort"),
    )
    is_active = (col("status") == ACTIVE).cast("int")
    deltas = (
        _month_end_statuses(audit_trail, year)
        .withColumn("change", is_active - lag(is_active, default=0).over(_by_period()))
        .join(cohort_members, "subscription_id")
        .selectExpr(
            "cohort", "greatest(period, cohort) AS period", "change", "0 AS joined"
        )
    )
    return (
        deltas.unionByName(
            cohort_members.selectExpr(
                "cohort", "cohort AS period", "0 AS change", "1 AS joined"
            )
        )
        .groupBy("cohort", "period")
        .agg(F.sum("change").alias("change"), F.sum("joined").alias("joined"))
        .selectExpr("*", f"explode(sequence(period, {_MONTHS - 1})) AS month")
        .groupBy(
            utc.month_from_index("cohort", year).alias("cohort_month"),
            expr("month - cohort AS months_since"),
        )
        .agg(
            F.sum("joined").alias("cohort_size"), F.sum("change").alias("active_count")
        )
        .selectExpr("*", "active_count / cohort_size AS retention")
    )


def status_forecast(
    audit_trail: DataFrame, subscriptions: DataFrame, year: int, months: int = 24
) -> DataFrame:
    """Forecast status counts for existing subscriptions with a Markov chain fitted on a year's month-end statuses."""
    window = _by_period()
    transitions = (
        _month_end_statuses(audit_trail.filter(col("new_status").isin(*STATUSES)), year)
        .withColumns(
            {
                "next_status": lead("status").over(window),
                "idle_months": lead("period", default=_MONTHS).over(window)
                - col("period")
                - 1,
            }
        )
        .selectExpr(
            "status AS origin",
            "stack(2, status, idle_months, next_status, 1) AS (target, moves)",
        )
    )
    initial_states = subscriptions.selectExpr(
        "string(NULL) AS origin", "status AS target", "1 AS moves"
    )

    def build_counts_expr(origin: str | None) -> str:
        conditions = (
            f"origin <=> {literal_sql(origin)} AND target = '{target}'"
            for target in STATUSES
        )
        return f"array({', '.join(f'coalesce(sum(IF({condition}, double(moves), 0)), 0)' for condition in conditions)})"

    def build_sum_expr(array_expr: str) -> str:
        return f"aggregate({array_expr}, 0D, (a, b) -> a + b)"

    transition_matrix = f"""transform(counts, (row, i) ->
        transform(row, (moves, j) -> coalesce(try_divide(moves, {build_sum_expr("row")}), IF(i = j, 1D, 0D))))"""
    inflow = "zip_with(held, chances, (holders, row) -> holders * row[j])"
    markov_step = (
        f"(held, month) -> transform(held, (unused, j) -> {build_sum_expr(inflow)})"
    )
    return (
        transitions.unionByName(initial_states)
        .groupBy("origin", "target")
        .agg(F.sum("moves").alias("moves"))
        .selectExpr(
            f"{build_counts_expr(None)} AS base",
            f"array({', '.join(map(build_counts_expr, STATUSES))}) AS counts",
        )
        .selectExpr(
            "base",
            f"{transition_matrix} AS chances",
            f"explode(sequence(0, {months:d})) AS months_ahead",
        )
        .selectExpr(
            "months_ahead",
            f"aggregate(array_repeat(0, months_ahead), base, {markov_step}) AS expected",
        )
        .selectExpr(
            "months_ahead",
            f"explode(map_from_arrays({literal_sql(STATUSES)}, expected)) AS (status, expected_count)",
        )
    )


def _closing_statuses(audit_trail: DataFrame, year: int, period: Column) -> DataFrame:
    """Return each subscription's latest status for every period in which one was recorded."""
    return (
        _filter_through_year(audit_trail, year)
        .filter("new_status IS NOT NULL")
        .groupBy("subscription_id", period.alias("period"))
        .agg(_latest_non_null("new_status").alias("status"))
    )


def _month_end_statuses(audit_trail: DataFrame, year: int) -> DataFrame:
    """Return closing statuses by month index. Events from earlier years are assigned to January."""
    return _closing_statuses(
        audit_trail, year, greatest(utc.month_index("created_at", year), lit(0))
    )


def _filter_through_year(audit_trail: DataFrame, year: int) -> DataFrame:
    return audit_trail.filter(
        utc.in_time_range("created_at", None, date(year + 1, 1, 1))
    )


def _latest_non_null(column: str) -> Column:
    return expr(f"max_by({column}, IF({column} IS NULL, NULL, struct(created_at, id)))")


def _by_period() -> WindowSpec:
    return Window.partitionBy("subscription_id").orderBy("period")
