-- The dated calendar files, each with its predecessor and the end of the nights it keeps.
-- uses: cleanse_calendar
SELECT
    source_file,
    scraped_date,
    lag(source_file) OVER in_order AS previous_file,
    coalesce(lead(scraped_date) OVER in_order, (scraped_date + INTERVAL 1 MONTH)::date) AS keep_before
FROM (SELECT DISTINCT source_file, scraped_date FROM cleanse_calendar WHERE scraped_date IS NOT NULL)
WINDOW in_order AS (ORDER BY scraped_date, source_file)
