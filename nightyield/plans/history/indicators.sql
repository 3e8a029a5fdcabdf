-- The category values of the training rows, numbered in one run.
-- uses: history_features
SELECT category, value, (row_number() OVER (ORDER BY place, value) - 1)::int AS slot
FROM (
    SELECT DISTINCT
        unnest(range(5)) AS place,
        unnest(['property_type', 'room_type', 'bed_type', 'cancellation_policy', 'neighbourhood']) AS category,
        unnest([property_type, room_type, bed_type, cancellation_policy, neighbourhood]) AS value
    FROM history_features
    WHERE year_month < '2020-05'
)
WHERE value IS NOT NULL
