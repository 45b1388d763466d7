-- Weekly retention of each token's users, by the week in which they first appeared.
WITH appearances AS (
    SELECT *, unnest([origin_from_address, origin_to_address]) AS address FROM token_transfers
),
weeks AS (
    SELECT DISTINCT network, contract_address, address, date_trunc('week', block_timestamp)::DATE AS week
    FROM appearances WHERE address IS NOT NULL
),
members AS (
    SELECT network, contract_address, address, min(week) AS cohort_week FROM weeks GROUP BY ALL
),
cohorts AS (
    SELECT network, contract_address, cohort_week, count(*) AS cohort_size FROM members GROUP BY ALL
)
SELECT network, contract_address, cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since,
    count(*) AS active_addresses, cohort_size, count(*) / cohort_size AS retention
FROM weeks JOIN members USING (network, contract_address, address) JOIN cohorts
    USING (network, contract_address, cohort_week)
GROUP BY network, contract_address, cohort_week, week, cohort_size
