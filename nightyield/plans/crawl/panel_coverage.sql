-- Per month, the listings on both sides of the panel join, on one, or in several snapshots.
-- uses: monthly_calendar, cleansed_listings
SELECT
    year_month,
    count(*) FILTER (booked IS NOT NULL AND files IS NOT NULL) AS matched,
    count(*) FILTER (files IS NULL) AS calendar_only,
    count(*) FILTER (booked IS NULL) AS listing_only,
    count(*) FILTER (files > 1) AS multi_snapshot
FROM monthly_calendar
FULL JOIN (
    SELECT id, year_month, count(DISTINCT source_file) AS files
    FROM cleansed_listings
    WHERE year_month IS NOT NULL
    GROUP BY ALL
) USING (id, year_month)
GROUP BY ALL
