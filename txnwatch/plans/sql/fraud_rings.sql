WITH RECURSIVE links AS MATERIALIZED ({account_links}),
reach AS (
    SELECT account_id, account_id AS origin FROM links
    UNION
    SELECT linked_id, origin FROM reach JOIN links USING (account_id) WHERE origin < linked_id
)
SELECT account_id, min(origin) AS ring_id, count(*) OVER (PARTITION BY min(origin)) AS ring_size
FROM reach
GROUP BY account_id
