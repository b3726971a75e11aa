WITH member_months AS (
    SELECT id, cohort_month, CAST(unnest(range(13 - month(cohort_month))) AS INTEGER) AS months_since
    FROM (
        SELECT id, CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS cohort_month FROM subscriptions
    )
    WHERE year(cohort_month) = 2024
), closing AS (
    SELECT m.id, cohort_month, months_since, last(new_status ORDER BY e.created_at, e.id) AS status
    FROM member_months m
    LEFT JOIN lifecycle_events e
        ON e.subscription_id = m.id
       AND new_status IS NOT NULL
       AND (e.created_at AT TIME ZONE 'UTC') < cohort_month + to_months(months_since + 1)
    GROUP BY m.id, cohort_month, months_since
)
SELECT cohort_month, months_since, count(*) AS cohort_size, count(*) FILTER (status = 'active') AS active_count,
       active_count / cohort_size AS retention
FROM closing
GROUP BY cohort_month, months_since
