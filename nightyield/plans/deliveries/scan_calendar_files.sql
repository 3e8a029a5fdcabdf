-- The records of the acceptable calendar files, with their file's date.
-- uses: accepted_records
SELECT
    source_file,
    wholes[list_position(header, 'listing_id')] AS listing_id,
    texts[list_position(header, 'date')] AS date,
    texts[list_position(header, 'available')] AS available,
    texts[list_position(header, 'price')] AS price,
    texts[list_position(header, 'adjusted_price')] AS adjusted_price,
    min(days[list_position(header, 'date')]) OVER (PARTITION BY source_file) AS scraped_date
FROM accepted_records
WHERE kind = 'calendar'
