SELECT unnest(['csv', 'json', 'parquet']) AS file_format, * FROM bank_transactions
