"""Forecast daily renewal volume."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, expr, greatest, lit

from tenure.forecasting.states import build_active_snapshots
from tenure.functions import utc
from tenure.model.lifecycle import RENEWAL
from tenure.sources.scratch import materialize

# Maximum number of days between the end of a term and its renewal, including retries.
_MAX_LAG_DAYS = 3

_PREDICTORS = {
    **{
        f"due_{lag}_days_ago": f"automatic AND lag = {lag}"
        for lag in range(_MAX_LAG_DAYS + 1)
    },
    "due_without_auto_renew": "NOT automatic",
}


def forecast_renewals(
    audit_log: DataFrame, first_day: utc.TimestampLike, horizon_days: int = 28
) -> DataFrame:
    """Return the `forecast` and `actual` renewal counts for each of `horizon_days` UTC days.

    Known expiry dates predict most renewals. A linear regression, fitted on all earlier periods of
    the same length, relates the terms ending on a day to renewals on that day and the next few.
    Training uses only rows before `first_day`.
    """
    start_date = utc.as_utc(first_day).date()
    due_terms = (
        build_active_snapshots(audit_log, start_date, horizon_days)
        .groupBy(
            "periods_ago",
            utc.day("expiry").alias("due_day"),
            expr("auto_renew IS NOT FALSE AS automatic"),
        )
        .agg(count("*").alias("terms"))
        .selectExpr("*", f"explode(sequence(0, {_MAX_LAG_DAYS})) AS lag")
        .withColumn("day_no", datediff("due_day", lit(start_date)) + col("lag"))
        .filter(f"floor(day_no / {horizon_days:d}) = -periods_ago")
        .select("day_no", "automatic", "lag", "terms")
    )
    day_index = datediff(utc.day("created_at"), lit(start_date))
    renewals = audit_log.filter(col("event_type") == RENEWAL).select(
        day_index.alias("day_no"), lit(1).alias("renewal")
    )
    min_day_index = min(audit_log.agg(F.min(day_index)).first()[0] or 0, -horizon_days)
    date_spine = audit_log.sparkSession.range(
        min_day_index, horizon_days, numPartitions=1
    ).toDF("day_no")
    daily_df = materialize(
        date_spine.unionByName(due_terms, allowMissingColumns=True)
        .unionByName(renewals, allowMissingColumns=True)
        .filter(col("day_no") < horizon_days)
        .groupBy("day_no")
        .agg(
            count("renewal").alias("actual"),
            *(
                expr(f"sum(IF({condition}, terms, 0)) AS {name}")
                for name, condition in _PREDICTORS.items()
            ),
        )
        .sortWithinPartitions("day_no")
    )

    features_df = VectorAssembler(
        inputCols=list(_PREDICTORS), outputCol="features"
    ).transform(daily_df)
    model = LinearRegression(labelCol="actual", regParam=1e-3, solver="normal").fit(
        features_df.filter("day_no < 0")
    )
    return model.transform(features_df.filter("day_no >= 0")).select(
        date_add(lit(start_date), col("day_no").cast("int")).alias("forecast_day"),
        "actual",
        greatest("prediction", lit(0.0)).alias("forecast"),
    )


def evaluate_forecast(forecast_df: DataFrame) -> DataFrame:
    """Return one row with the actual and forecast totals and the weighted absolute percentage error as a ratio."""
    return forecast_df.selectExpr(
        "double(sum(actual)) AS actual_total",
        "sum(forecast) AS forecast_total",
        "try_divide(sum(abs(forecast - actual)), sum(actual)) AS relative_error",
    )
