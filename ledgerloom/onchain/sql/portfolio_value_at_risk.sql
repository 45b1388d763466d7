-- One-day 95% value at risk and expected shortfall of every holder's portfolio under each past day's price moves.
WITH closes AS (
    SELECT network, token_address, price_hour::DATE AS day,
        first(price ORDER BY price_hour DESC, inserted_at DESC, price DESC) AS close
    FROM prices_hourly WHERE price > 0 GROUP BY ALL
),
moves AS (
    SELECT c.network, c.token_address, c.day, 1 - c.close / p.close AS fall
    FROM closes c JOIN closes p ON p.network = c.network AND p.token_address = c.token_address AND p.day = c.day - 1
),
balances AS (
    SELECT network, user_address, contract_address AS token_address,
        first(current_bal ORDER BY block_number DESC, current_bal DESC) AS balance
    FROM current_balances WHERE contract_address IS NOT NULL AND current_bal IS NOT NULL GROUP BY ALL
),
held AS (
    SELECT network, user_address, token_address, balance * latest AS exposure
    FROM balances
    LEFT JOIN (SELECT network, token_address, arg_max(close, day) AS latest FROM closes GROUP BY ALL)
        USING (network, token_address)
    WHERE balance > 0
),
losses AS (
    SELECT network, user_address, day, sum(coalesce(exposure * fall, 0)) AS loss
    FROM held JOIN (SELECT DISTINCT network, day FROM moves) USING (network)
    LEFT JOIN moves USING (network, token_address, day) GROUP BY ALL
),
worst AS (
    FROM losses
    QUALIFY row_number() OVER (PARTITION BY network, user_address ORDER BY loss DESC)
        <= ceil(count(*) OVER (PARTITION BY network, user_address) / 20)
)
FROM (
    SELECT network, user_address, count(*) AS positions, count(*) - count(exposure) AS unpriced_positions,
        coalesce(sum(exposure), 0) AS value_usd
    FROM held GROUP BY ALL
)
LEFT JOIN (SELECT network, user_address, min(loss) AS var_usd, avg(loss) AS shortfall_usd FROM worst GROUP BY ALL)
    USING (network, user_address)
