-- The model rows of the training months and the test month.
-- uses: latest_visits
SELECT id, year_month, CASE WHEN year_month = '2020-06' THEN 'test' ELSE 'train' END AS split, booked::double AS actual
FROM latest_visits
WHERE year_month <= '2020-06'
