-- Per file and column, the filled cells that cleansing turns into null.
WITH cells AS (
    SELECT 'calendar' AS kind, source_file, column_name, cell
    FROM (UNPIVOT calendar_snapshots ON date, available, price, adjusted_price INTO NAME column_name VALUE cell)
    UNION ALL
    SELECT 'listings', source_file, column_name, cell
    FROM (
        UNPIVOT (SELECT COLUMNS(* EXCLUDE (price))::varchar FROM listing_snapshots)
        ON COLUMNS(* EXCLUDE (source_file)) INTO NAME column_name VALUE cell
    )
)
SELECT kind, source_file, column_name, count(*) AS filled_cells, count(*) FILTER (NOT readable) AS unparsed_cells
FROM (
    SELECT *, CASE
        WHEN column_name IN (
            'date', 'last_scraped', 'calendar_last_scraped', 'first_review', 'last_review', 'host_since'
        ) THEN strftime(try_cast(cell AS date), '%Y-%m-%d') IS NOT DISTINCT FROM cell
        WHEN column_name IN (
            'available', 'instant_bookable', 'is_business_travel_ready', 'require_guest_profile_picture',
            'require_guest_phone_verification', 'is_location_exact', 'host_is_superhost', 'host_has_profile_pic',
            'host_identity_verified'
        ) THEN cell IN ('t', 'f')
        WHEN column_name IN (
            'price', 'adjusted_price', 'security_deposit', 'cleaning_fee', 'extra_people'
        ) THEN regexp_full_match(regexp_replace(cell, '[$,]', '', 'g'), ' *-?\d+(\.\d+)? *')
        WHEN column_name IN (
            'host_response_rate', 'host_acceptance_rate'
        ) THEN regexp_full_match(replace(cell, '%', ''), ' *-?\d+(\.\d+)? *')
        WHEN column_name IN (
            'bathrooms', 'bedrooms', 'beds', 'square_feet', 'minimum_nights_avg_ntm', 'maximum_nights_avg_ntm',
            'review_scores_rating', 'review_scores_accuracy', 'review_scores_cleanliness', 'review_scores_checkin',
            'review_scores_communication', 'review_scores_location', 'review_scores_value', 'reviews_per_month',
            'latitude', 'longitude'
        ) THEN isfinite(try_cast(cell AS double))
    END AS readable
    FROM cells
    WHERE cell != ''
)
GROUP BY ALL
HAVING unparsed_cells > 0
