-- One row per listing and night, from the file that governs the night.
-- uses: cleanse_calendar, calendar_files
SELECT
    id, date, max(booked) AS booked, max(base_price) AS base_price, max(txn_price) AS txn_price,
    scraped_date, source_file
FROM cleanse_calendar
JOIN calendar_files USING (source_file, scraped_date)
WHERE date < keep_before
GROUP BY ALL
