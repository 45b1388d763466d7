-- Daily transferred volume of each token in its smallest unit, exact even for 256-bit amounts.
WITH amounts AS (
    SELECT *, (CASE WHEN regexp_full_match(raw_amount, '[0-9]{1,78}') THEN raw_amount END)::BIGNUM AS units
        FROM token_transfers
)
SELECT network, contract_address, block_timestamp::DATE AS day, count(units) AS valid_rows,
    count(*) - count(units) AS invalid_rows, coalesce(sum(units)::VARCHAR, '0') AS raw_total,
    max(units)::VARCHAR AS raw_max
FROM amounts GROUP BY ALL
