-- Daily value locked in every pool by contract, with earlier balances carried in.
WITH days AS (
    SELECT unnest(generate_series(DATE '2024-01-01', DATE '2024-02-04', INTERVAL 1 DAY))::DATE AS day
),
pools AS (
    SELECT DISTINCT network, pool_address AS user_address FROM dex_swaps
),
in_force AS (
    SELECT network, token_address, price_hour, first(price ORDER BY inserted_at DESC, price DESC) AS price
    FROM prices_hourly WHERE price IS NOT NULL GROUP BY ALL
),
main AS (
    SELECT network, user_address, contract_address
    FROM current_balances JOIN pools USING (network, user_address)
    WHERE contract_address IS NOT NULL AND usd_value_now IS NOT NULL
    GROUP BY network, user_address, contract_address
    QUALIFY row_number() OVER (PARTITION BY network, user_address ORDER BY max(usd_value_now) DESC,
        contract_address) <= 2
),
means AS (
    SELECT network, user_address, contract_address, block_timestamp::DATE AS day, avg(current_bal) AS mean
    FROM balance_deltas GROUP BY ALL
),
openings AS (
    SELECT network, user_address, contract_address,
        first(current_bal ORDER BY block_timestamp DESC, inserted_at DESC, current_bal DESC) AS opening
    FROM balance_deltas WHERE current_bal IS NOT NULL AND block_timestamp::DATE < DATE '2024-01-01' GROUP BY ALL
),
filled AS (
    SELECT *, coalesce(
        last_value(mean IGNORE NULLS) OVER (PARTITION BY network, user_address, contract_address ORDER BY day), opening
    ) AS current_bal
    FROM (FROM main, days)
    LEFT JOIN means USING (network, user_address, contract_address, day)
    LEFT JOIN openings USING (network, user_address, contract_address)
)
SELECT f.network, user_address AS pool_address, day, contract_address, current_bal, price, current_bal * price AS tvl,
    sum(current_bal * price) OVER (PARTITION BY f.network, user_address, day) AS total_tvl
FROM filled f JOIN in_force p ON p.network = f.network AND token_address = contract_address
    AND price_hour::TIMESTAMP = day
