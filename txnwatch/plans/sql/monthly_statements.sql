WITH moves AS (
    SELECT account_id, txn_id, txn_date, amount, date_trunc('month', txn_date)::DATE AS month,
           lower(strip_accents(txn_type)) = 'deposit' AS is_deposit,
           if(is_deposit, amount, -amount) AS change
    FROM bank_transactions
), balanced AS (
    SELECT moves.*, balance + change - sum(change) OVER (
               PARTITION BY account_id ORDER BY txn_date DESC, txn_id DESC
           ) AS afterwards
    FROM moves JOIN accounts USING (account_id)
), months AS (
    SELECT range::DATE AS statement_month
    FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)
), sums AS (
    SELECT a.account_id, statement_month,
           count(*) FILTER (month = statement_month) AS txns,
           coalesce(sum(amount) FILTER (month = statement_month AND is_deposit), 0) AS paid_in,
           coalesce(sum(amount) FILTER (month = statement_month AND NOT is_deposit), 0) AS paid_out,
           balance - coalesce(sum(change), 0) AS opening,
           min(afterwards) FILTER (month = statement_month) AS lowest
    FROM accounts a
    JOIN months ON statement_month >= date_trunc('month', opened_date)
    LEFT JOIN balanced b ON b.account_id = a.account_id AND month >= statement_month
    GROUP BY a.account_id, statement_month, balance
)
SELECT account_id, statement_month, txns,
       paid_in::DECIMAL(25, 2) AS money_in, paid_out::DECIMAL(25, 2) AS money_out,
       opening::DECIMAL(25, 2) AS opening_balance,
       least(opening, lowest)::DECIMAL(25, 2) AS lowest_balance,
       (opening + paid_in - paid_out)::DECIMAL(25, 2) AS closing_balance
FROM sums
