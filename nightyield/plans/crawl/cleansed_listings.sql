-- All cleansed columns of every raw listing row.
SELECT
    * EXCLUDE (last_scraped) RENAME (
        minimum_minimum_nights AS min_minimum_nights,
        maximum_minimum_nights AS max_minimum_nights,
        minimum_maximum_nights AS min_maximum_nights,
        maximum_maximum_nights AS max_maximum_nights,
        minimum_nights_avg_ntm AS avg_minimum_nights,
        maximum_nights_avg_ntm AS avg_maximum_nights,
        calculated_host_listings_count AS host_listings_count,
        calculated_host_listings_count_entire_homes AS host_entire_homes,
        calculated_host_listings_count_private_rooms AS host_private_rooms,
        calculated_host_listings_count_shared_rooms AS host_shared_rooms
    ),
    min(last_scraped) OVER (PARTITION BY source_file) AS scraped_date,
    strftime(min(last_scraped) OVER (PARTITION BY source_file), '%Y-%m') AS year_month
FROM (
    SELECT
        id, accommodates, amenities, guests_included, minimum_nights, maximum_nights, minimum_minimum_nights,
        maximum_minimum_nights, minimum_maximum_nights, maximum_maximum_nights, calendar_updated, has_availability,
        availability_30, availability_60, availability_90, availability_365, number_of_reviews,
        number_of_reviews_ltm, price, weekly_price, monthly_price, street, neighbourhood_cleansed, city, state,
        zipcode, market, smart_location, country, host_id, host_neighbourhood, host_response_time,
        calculated_host_listings_count, calculated_host_listings_count_entire_homes,
        calculated_host_listings_count_private_rooms, calculated_host_listings_count_shared_rooms,
        host_verifications, source_file,
        lower(COLUMNS(['property_type', 'room_type', 'bed_type', 'cancellation_policy'])),
        try_cast(regexp_extract(COLUMNS([
            'last_scraped', 'calendar_last_scraped', 'first_review', 'last_review', 'host_since'
        ]), '^\d{4}-\d\d-\d\d$') AS date),
        list_position(['f', 't'], COLUMNS([
            'instant_bookable', 'is_business_travel_ready', 'require_guest_profile_picture',
            'require_guest_phone_verification', 'is_location_exact', 'host_is_superhost', 'host_has_profile_pic',
            'host_identity_verified'
        ])) - 1,
        try_cast(regexp_extract(regexp_replace(COLUMNS([
            'security_deposit', 'cleaning_fee', 'extra_people'
        ]), '[$,]', '', 'g'), '^ *(-?\d+(\.\d+)?) *$', 1) AS double),
        try_cast(regexp_extract(replace(COLUMNS([
            'host_response_rate', 'host_acceptance_rate'
        ]), '%', ''), '^ *(-?\d+(\.\d+)?) *$', 1) AS double),
        list_filter([COLUMNS([
            'bathrooms', 'bedrooms', 'beds', 'square_feet', 'minimum_nights_avg_ntm', 'maximum_nights_avg_ntm',
            'review_scores_rating', 'review_scores_accuracy', 'review_scores_cleanliness', 'review_scores_checkin',
            'review_scores_communication', 'review_scores_location', 'review_scores_value', 'reviews_per_month',
            'latitude', 'longitude'
        ])], lambda number: isfinite(number))[1]
    FROM listing_snapshots
)
