-- Median prices and nights booked per listing and month.
-- uses: trim_snapshots
SELECT
    id, strftime(date, '%Y-%m') AS year_month, median(base_price) AS base_price, median(txn_price) AS txn_price,
    count(*) FILTER (booked = 1) AS booked
FROM trim_snapshots
GROUP BY ALL
