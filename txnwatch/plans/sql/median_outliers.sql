WITH centred AS (
    SELECT *, median(amount::DECIMAL(25, 4)) OVER (PARTITION BY account_id) AS centre
    FROM bank_transactions
),
spread AS (
    SELECT *, median(abs(amount - centre)) OVER (PARTITION BY account_id) AS deviation
    FROM centred
)
SELECT txn_id, account_id, amount, centre::DOUBLE AS median_amount,
       deviation::DOUBLE AS median_deviation
FROM spread
WHERE deviation > 0 AND amount > centre + 4.4478 * deviation
