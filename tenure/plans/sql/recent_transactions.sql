SELECT subscription_id,
       CAST(row_number() OVER (PARTITION BY subscription_id ORDER BY processed_at DESC, id DESC) AS INTEGER) AS recency,
       id, event_type, status, amount_usd, processed_at
FROM txn_ledger
QUALIFY recency <= 5
