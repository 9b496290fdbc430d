-- Pairs of accounts that were flagged at the same merchant in the same hour.
WITH visits AS (
    SELECT DISTINCT account_id, merchant_key, date_trunc('hour', txn_date) AS visit_hour
    FROM ({merchant_visits})
    WHERE flag
)
SELECT DISTINCT one.account_id, other.account_id AS linked_id
FROM visits AS one JOIN visits AS other USING (merchant_key, visit_hour)
WHERE one.account_id <> other.account_id
