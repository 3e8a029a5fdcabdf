-- Every calendar month from each listing's first to its last.
-- uses: latest_visits
SELECT *, lag(txn_price) OVER by_month AS previous_price, lag(booked) OVER by_month AS previous_booked
FROM (
    SELECT
        id, year_month, booked IS NOT NULL AS observed,
        CASE
            WHEN observed THEN txn_price
            ELSE last_value(txn_price IGNORE NULLS) OVER (PARTITION BY id ORDER BY year_month)
        END AS txn_price,
        booked
    FROM (
        SELECT id, strftime(unnest(generate_series(min(start), max(start), INTERVAL 1 MONTH)), '%Y-%m') AS year_month
        FROM (SELECT id, (year_month || '-01')::date AS start FROM latest_visits)
        GROUP BY id
    )
    LEFT JOIN latest_visits USING (id, year_month)
)
WINDOW by_month AS (PARTITION BY id ORDER BY year_month)
