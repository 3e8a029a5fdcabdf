-- Every raw calendar row, typed, with its file's date.
SELECT * EXCLUDE (source_file), min(date) OVER (PARTITION BY source_file) AS scraped_date, source_file
FROM (
    SELECT
        listing_id AS id,
        CASE WHEN strftime(try_cast(date AS date), '%Y-%m-%d') = date THEN try_cast(date AS date) END AS date,
        available,
        CASE available WHEN 'f' THEN 1 WHEN 't' THEN 0 END AS booked,
        try_cast(regexp_extract(regexp_replace(price, '[$,]', '', 'g'), '^ *(-?\d+(\.\d+)?) *$', 1) AS double)
            AS base_price,
        try_cast(regexp_extract(regexp_replace(adjusted_price, '[$,]', '', 'g'), '^ *(-?\d+(\.\d+)?) *$', 1) AS double)
            AS txn_price,
        source_file
    FROM calendar_snapshots
)
