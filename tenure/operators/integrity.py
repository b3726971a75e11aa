"""Integrity checks for stored tables: foreign keys, business rules, audit chain continuity and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, when

from tenure.functions.business import (
    TOTAL_TYPE,
    first_failed_check,
    is_charge,
    next_status,
)
from tenure.functions.literals import list_sql
from tenure.model.events import PLANS
from tenure.model.lifecycle import REFUND
from tenure.model.tables import CUSTOMERS, LEDGER, SUBSCRIPTIONS, WarehouseTable
from tenure.operators.messages import with_payload
from tenure.operators.ordered import lag, running_sum, with_running
from tenure.operators.skew import lookup_join
from tenure.sources.scratch import materialize

# Conditions that every row must satisfy. As with a CHECK constraint, a null result passes.
BUSINESS_RULES = {
    CUSTOMERS: {
        "email_format": r"email RLIKE r'\A[^@\s]++@[^@\s][^@\s.]*+\.[^@\s]++\z'",
        "country_code": "length(country) = 2",
    },
    SUBSCRIPTIONS: {
        "amount_positive": "amount_usd > 0",
        "expiry_after_start": "expires_at > started_at",
        "known_plan": f"plan IN ({list_sql(PLANS)})",
        "cancelled_at_consistent": "isnotnull(cancelled_at) = (status = 'cancelled')",
    },
    LEDGER: {
        "refund_negative": f"event_type != '{REFUND}' OR amount_usd < 0",
        "coordinates_complete": (
            "isnull(kafka_topic) = isnull(kafka_partition) AND isnull(kafka_topic) = isnull(kafka_offset)"
        ),
    },
}


def find_orphans(tables: Mapping[WarehouseTable, DataFrame]) -> DataFrame:
    """Return one row per child row and foreign key with a missing parent, using one anti join for all keys."""
    foreign_key_dfs, parent_key_dfs = [], {}
    for table, df in tables.items():
        if table.parents:
            key_structs = ", ".join(
                f"struct('{name}' AS column_name, {name} AS missing_id)"
                for name, _ in table.parents
            )
            foreign_key_dfs.append(
                df.selectExpr(
                    f"'{table.name}' AS table_name",
                    "string(id) AS row_id",
                    f"inline(array({key_structs}))",
                )
            )
        for name, parent in table.parents:
            parent_key_dfs[name] = tables[parent].selectExpr(
                f"'{name}' AS column_name", "id AS missing_id"
            )
    return lookup_join(
        reduce(DataFrame.unionByName, foreign_key_dfs),
        reduce(DataFrame.unionByName, parent_key_dfs.values()),
        ["column_name", "missing_id"],
        "left_anti",
    ).select("table_name", "row_id", "column_name", "missing_id")


def business_rule_violations(tables: Mapping[WarehouseTable, DataFrame]) -> DataFrame:
    """Return one row per stored row and violated rule in BUSINESS_RULES."""
    violation_dfs = (
        _rule_violations(
            tables[table], rules, f"'{table.name}' AS table_name", "id AS row_id"
        )
        for table, rules in BUSINESS_RULES.items()
    )
    return reduce(DataFrame.unionByName, violation_dfs)


def audit_chain_breaks(audit_df: DataFrame) -> DataFrame:
    """Return audit rows that do not continue from the preceding row's status or that violate the state machine."""
    transitions_df = audit_df.selectExpr(
        "id",
        "subscription_id",
        "event_type",
        "previous_status",
        "coalesce(new_status, previous_status) AS result",
    )
    lagged_df = with_running(
        transitions_df, ["subscription_id"], ["id"], result_before=lag("result")
    )
    rules = {
        "gap": "previous_status <=> result_before",
        "illegal": "expected IS NOT NULL",
        "wrong_result": "expected IS NULL OR expected <=> result",
    }
    expected_df = lagged_df.withColumn("expected", next_status("previous_status"))
    return _rule_violations(expected_df, rules, "id", "subscription_id").select(
        "id", "rule", "subscription_id"
    )


def warehouse_mismatches(
    subscriptions_df: DataFrame, audit_df: DataFrame, ledger_df: DataFrame
) -> DataFrame:
    """Return subscriptions whose status, expiry or event count differs across the three tables."""
    audit_summary_df = (
        with_payload(audit_df, "expires_at", "new_expiry")
        .withColumn("expiry", coalesce("expires_at", "new_expiry"))
        .groupBy("subscription_id")
        .agg(
            expr(
                "max_by(new_status, id) FILTER (WHERE new_status IS NOT NULL) AS trail_status"
            ),
            expr(
                "max_by(expiry, id) FILTER (WHERE expiry IS NOT NULL) AS trail_expiry"
            ),
            count("*").alias("trail_rows"),
        )
    )
    ledger_counts_df = (
        ledger_df.filter("status != 'failed'")
        .groupBy("subscription_id")
        .agg(count("*").alias("ledger_rows"))
    )
    return (
        subscriptions_df.withColumn("subscription_id", col("id"))
        .join(audit_summary_df, "subscription_id", "left")
        .join(ledger_counts_df, "subscription_id", "left")
        .fillna(0, ["trail_rows", "ledger_rows"])
        .filter(
            "NOT (status <=> trail_status AND expires_at <=> trail_expiry AND trail_rows = ledger_rows)"
        )
        .select(
            "id",
            "status",
            "trail_status",
            "expires_at",
            "trail_expiry",
            "trail_rows",
            "ledger_rows",
        )
    )


def reconcile_refunds(audit_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    """Join each audited refund to its charge and add the running refund total and a `finding`."""
    parsed_df = with_payload(
        audit_df.filter(f"event_type = '{REFUND}'"),
        "transaction_id",
        "refund_amount",
        "original_amount",
    )
    refunds_df = materialize(
        parsed_df.selectExpr(
            "id",
            "lower(transaction_id) AS transaction_id",
            "refund_amount",
            "original_amount",
        )
    )
    charges_df = ledger_df.filter(is_charge()).selectExpr(
        "id AS transaction_id", "amount_usd AS charge_usd"
    )
    running_totals_df = with_running(
        refunds_df, ["transaction_id"], ["id"], refunded=running_sum("refund_amount")
    )
    finding = first_failed_check(
        {
            "unreadable": "isnotnull(transaction_id) AND isnotnull(refund_amount) AND isnotnull(original_amount)",
            "no_charge": "charge_usd IS NOT NULL",
            "original_differs": "original_amount = charge_usd",
            "over_refunded": "refunded <= charge_usd",
        }
    )
    return lookup_join(running_totals_df, charges_df, ["transaction_id"]).select(
        "id",
        "transaction_id",
        "refund_amount",
        "charge_usd",
        when(isnotnull("transaction_id"), col("refunded"))
        .cast(TOTAL_TYPE)
        .alias("refunded_to_date"),
        coalesce(finding, lit("ok")).alias("finding"),
    )


def _rule_violations(
    df: DataFrame, rules: Mapping[str, str], *columns: str
) -> DataFrame:
    """Return `columns` and the `rule` name once for each rule that evaluates to false for a row."""
    checks = ", ".join(
        f"IF(NOT ({condition}), '{name}', NULL)" for name, condition in rules.items()
    )
    return df.selectExpr(*columns, f"explode(array({checks})) AS rule").filter(
        "rule IS NOT NULL"
    )
