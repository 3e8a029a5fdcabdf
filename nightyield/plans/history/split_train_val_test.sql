-- The model rows of the training months, the validation month and the test month.
-- uses: latest_visits
SELECT
    id, year_month,
    CASE year_month WHEN '2020-06' THEN 'test' WHEN '2020-05' THEN 'val' ELSE 'train' END AS split,
    booked::double AS actual
FROM latest_visits
WHERE year_month <= '2020-06'
