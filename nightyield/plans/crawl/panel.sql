-- All columns of the panel: the monthly calendar beside the month's latest listing snapshot.
-- uses: monthly_calendar, cleansed_listings
SELECT * EXCLUDE (source_file)
FROM monthly_calendar
JOIN cleansed_listings USING (id, year_month)
QUALIFY row_number() OVER (PARTITION BY id, year_month ORDER BY scraped_date DESC, source_file DESC) = 1
