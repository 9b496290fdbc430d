WITH newest AS (
    SELECT * EXCLUDE (update_id, changed_at)
    FROM account_updates
    QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY changed_at DESC, update_id DESC) = 1
),
changed AS (
    FROM newest EXCEPT FROM accounts
)
SELECT *, if(account_id IN (SELECT account_id FROM accounts), 'updated', 'inserted') AS outcome
FROM changed
UNION ALL
SELECT *, 'unchanged' FROM accounts ANTI JOIN changed USING (account_id)
