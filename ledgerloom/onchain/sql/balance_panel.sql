-- Every holding's mean balance on every day, carried over the days without a change.
WITH days AS (
    SELECT unnest(generate_series(DATE '2023-12-18', DATE '2024-02-04', INTERVAL 1 DAY))::DATE AS day
),
daily AS (
    SELECT network, user_address, contract_address, day,
        count(*) FILTER (block_timestamp::DATE = day) AS changes,
        avg(current_bal) FILTER (block_timestamp::DATE = day) AS mean,
        max(decimals) FILTER (block_timestamp::DATE = day) AS places
    FROM balance_deltas, days GROUP BY network, user_address, contract_address, day
)
SELECT network, user_address, contract_address, day, changes,
    last_value(mean IGNORE NULLS) OVER so_far AS current_bal, last_value(places IGNORE NULLS) OVER so_far AS decimals
FROM daily
WINDOW so_far AS (PARTITION BY network, user_address, contract_address ORDER BY day)
