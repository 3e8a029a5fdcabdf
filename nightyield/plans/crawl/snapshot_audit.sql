-- What becomes of the rows of each calendar file.
-- uses: cleanse_calendar, calendar_files
SELECT
    source_file, scraped_date, keep_before,
    count(*) AS row_count,
    count(DISTINCT id) AS listings,
    count(*) FILTER (date IS NULL) AS undated_rows,
    count(*) FILTER (date >= keep_before) AS overlap_rows,
    count(DISTINCT (id, date)) FILTER (date < keep_before) AS kept_nights,
    count(*) FILTER (date < keep_before) - kept_nights AS duplicate_rows
FROM cleanse_calendar
LEFT JOIN calendar_files USING (source_file, scraped_date)
GROUP BY source_file, scraped_date, keep_before
