SELECT *, CAST(processed_at AT TIME ZONE 'UTC' AS DATE) AS processed_day FROM txn_ledger
