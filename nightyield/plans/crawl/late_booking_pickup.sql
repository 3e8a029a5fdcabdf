-- Nights that were booked or released between consecutive files, by weeks of lead time.
-- uses: cleanse_calendar, calendar_files
WITH seen AS (
    SELECT source_file, id, date, max(booked) AS booked FROM cleanse_calendar WHERE booked IS NOT NULL GROUP BY ALL
)
SELECT
    file.source_file,
    ((later.date - file.scraped_date) // 7)::int AS lead_week,
    count(*) AS nights,
    count(*) FILTER (earlier.booked = 0) AS free_before,
    count(*) FILTER (earlier.booked = 0 AND later.booked = 1) AS picked_up,
    count(*) FILTER (earlier.booked = 1 AND later.booked = 0) AS released,
    picked_up / nullif(free_before, 0) AS pickup_rate
FROM calendar_files AS file
JOIN seen AS later ON later.source_file = file.source_file
JOIN seen AS earlier ON earlier.source_file = file.previous_file AND earlier.id = later.id AND earlier.date = later.date
GROUP BY 1, 2
