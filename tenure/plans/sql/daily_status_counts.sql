WITH spans AS (
    SELECT new_status AS status, day AS first_day,
           lead(day) OVER (PARTITION BY subscription_id ORDER BY created_at, id) AS next_day
    FROM (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day FROM lifecycle_events)
    WHERE new_status IS NOT NULL
), calendar AS (
    SELECT DATE '2024-01-01' + CAST(range AS INTEGER) AS report_day FROM range(366)
)
SELECT report_day, status, count(*) AS subscription_count
FROM calendar
JOIN spans ON report_day >= first_day AND report_day < coalesce(next_day, DATE '2025-01-01')
GROUP BY report_day, status
