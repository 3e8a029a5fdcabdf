-- The reach, demand and price of every amenity and host verification.
-- uses: panel
WITH pieces AS (
    SELECT
        id, year_month, 'amenity' AS kind,
        replace(unnest(regexp_extract_all(amenities[2:-2], '("[^"]*"|[^,"])+')), '"', '') AS piece
    FROM panel
    WHERE amenities LIKE '{%}'
    UNION ALL
    SELECT
        id, year_month, 'verification',
        replace(unnest(regexp_extract_all(host_verifications[2:-2], $$('[^']*'|[^,'])+$$)), $$'$$, '')
    FROM panel
    WHERE host_verifications LIKE '[%]'
)
SELECT
    kind, item, count(*) AS listing_months, count(DISTINCT id) AS listings, avg(booked) AS mean_booked,
    avg(txn_price) AS mean_price
FROM (SELECT DISTINCT id, year_month, kind, lower(trim(piece, ' ')) AS item FROM pieces)
JOIN panel USING (id, year_month)
WHERE item != ''
GROUP BY ALL
