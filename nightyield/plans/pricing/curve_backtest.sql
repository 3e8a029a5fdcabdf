-- Past curves read at the price that was charged, against the nights that were booked.
-- uses: monotone_demand, latest_visits
SELECT
    year_month, count(*) AS curves, count(*) - count(pred) AS outside_grid, avg(pred - actual) AS bias,
    avg(abs(pred - actual)) AS mae, sqrt(avg((ln(1 + actual) - ln(1 + pred)) ** 2)) AS rmsle
FROM (
    SELECT
        year_month, outcome.booked AS actual,
        CASE WHEN txn_price BETWEEN min(price) OVER curve AND max(price) OVER curve THEN point.booked END AS pred
    FROM monotone_demand AS point
    JOIN latest_visits AS outcome USING (id, year_month)
    WHERE txn_price IS NOT NULL
    WINDOW curve AS (PARTITION BY id, year_month)
    QUALIFY row_number() OVER (PARTITION BY id, year_month ORDER BY abs(price - txn_price), price) = 1
)
GROUP BY year_month
