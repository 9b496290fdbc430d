-- The transactions that name a merchant, with the form in which it is compared.
SELECT *, lower(trim(merchant, ' ')) AS merchant_key, coalesce(is_flagged = 1, false) AS flag
FROM bank_transactions
WHERE trim(merchant, ' ') <> ''
