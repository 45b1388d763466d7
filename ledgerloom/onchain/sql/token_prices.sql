-- Mean price per symbol, resampled to calendar periods from hours to years.
WITH units AS (
    FROM (VALUES ('h', 'hour'), ('d', 'day'), ('w', 'week'), ('m', 'month'), ('q', 'quarter'), ('y', 'year')) u(freq,
        unit)
)
SELECT freq, network, date_trunc(unit, price_hour::TIMESTAMP) AS time_period, symbol, avg(price) AS mean_price
FROM prices_hourly, units
WHERE price_hour::TIMESTAMP >= date_trunc(unit, TIMESTAMP '2023-12-18')
GROUP BY ALL ORDER BY time_period DESC, symbol NULLS LAST
