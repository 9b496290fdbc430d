WITH states AS (
    SELECT * FROM accounts
    UNION ALL BY NAME
    SELECT * FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY account_id, changed_at ORDER BY update_id DESC) = 1
), versions AS (
    SELECT *, (customer_name, account_type, branch, city, opened_date, balance) AS details
    FROM states
    QUALIFY details IS DISTINCT FROM
        lag(details) OVER (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
)
SELECT account_id, row_number() OVER in_time AS version_no,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to,
       customer_name, account_type, branch, city, opened_date, balance
FROM versions
WINDOW in_time AS (PARTITION BY account_id ORDER BY changed_at NULLS FIRST)
