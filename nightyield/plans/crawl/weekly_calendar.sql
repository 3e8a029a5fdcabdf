-- Nights, nights booked and median prices per listing and week.
-- uses: trim_snapshots
SELECT
    id, date_trunc('week', date)::date AS week_start, count(*) AS nights, count(*) FILTER (booked = 1) AS booked,
    median(base_price) AS base_price, median(txn_price) AS txn_price
FROM trim_snapshots
GROUP BY ALL
