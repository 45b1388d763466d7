-- The holders, balance and USD value of every coin's contract on each known network.
WITH coin_fetches AS (
    SELECT *, (CASE WHEN http_status = 200 AND json_valid(body) THEN body END)::JSON AS doc
    FROM market_responses WHERE endpoint = 'coin'
),
coins AS (
    SELECT subject AS coin, doc,
        CASE WHEN NOT json_exists(doc, '$.market_data.current_price.usd')
            AND json_type(doc, '$.market_data') IS DISTINCT FROM 'NULL'
            AND json_type(doc, '$.market_data.current_price') IS DISTINCT FROM 'NULL' THEN 1
        ELSE (doc ->> '$.market_data.current_price.usd')::DOUBLE END AS usd_price
    FROM coin_fetches WHERE (doc ->> '$.id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY subject ORDER BY fetched_at DESC, response_id DESC) = 1
),
contracts AS (
    SELECT coin, network, usd_price, lower(last(e.value ORDER BY e.id) ->> '$') AS contract_address
    FROM coins, json_each(doc -> 'platforms') e JOIN chain_map ON platform = e.key GROUP BY coin, network, usd_price
),
balances AS (
    FROM current_balances WHERE current_bal IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY network, contract_address, user_address ORDER BY block_number DESC, current_bal DESC
    ) = 1 AND current_bal > 0
),
totals AS (
    SELECT coin, network, contract_address, usd_price, count(current_bal) AS holders,
        coalesce(sum(current_bal), 0) AS total_balance
    FROM contracts LEFT JOIN balances USING (network, contract_address) WHERE contract_address != '' GROUP BY ALL
)
SELECT coin, network, contract_address, holders, total_balance, total_balance * usd_price AS value_usd,
    total_balance / nullif(sum(total_balance) OVER (PARTITION BY coin), 0) AS network_share
FROM totals
