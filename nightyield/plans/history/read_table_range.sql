-- The history rows of three months, unchanged.
SELECT * FROM listing_history WHERE year_month BETWEEN '2020-03' AND '2020-05'
