-- The records of the acceptable listings files, with their file's date.
-- uses: accepted_records
SELECT
    source_file,
    wholes[list_position(header, 'id')] AS id,
    texts[list_position(header, 'last_scraped')] AS last_scraped,
    texts[list_position(header, 'property_type')] AS property_type,
    texts[list_position(header, 'room_type')] AS room_type,
    wholes[list_position(header, 'accommodates')] AS accommodates,
    decimals[list_position(header, 'bathrooms')] AS bathrooms,
    decimals[list_position(header, 'bedrooms')] AS bedrooms,
    decimals[list_position(header, 'beds')] AS beds,
    texts[list_position(header, 'bed_type')] AS bed_type,
    texts[list_position(header, 'amenities')] AS amenities,
    decimals[list_position(header, 'square_feet')] AS square_feet,
    texts[list_position(header, 'instant_bookable')] AS instant_bookable,
    texts[list_position(header, 'cancellation_policy')] AS cancellation_policy,
    wholes[list_position(header, 'guests_included')] AS guests_included,
    wholes[list_position(header, 'minimum_nights')] AS minimum_nights,
    wholes[list_position(header, 'maximum_nights')] AS maximum_nights,
    decimals[list_position(header, 'minimum_nights_avg_ntm')] AS minimum_nights_avg_ntm,
    decimals[list_position(header, 'maximum_nights_avg_ntm')] AS maximum_nights_avg_ntm,
    texts[list_position(header, 'calendar_updated')] AS calendar_updated,
    wholes[list_position(header, 'availability_365')] AS availability_365,
    wholes[list_position(header, 'number_of_reviews')] AS number_of_reviews,
    texts[list_position(header, 'first_review')] AS first_review,
    texts[list_position(header, 'last_review')] AS last_review,
    decimals[list_position(header, 'review_scores_rating')] AS review_scores_rating,
    decimals[list_position(header, 'reviews_per_month')] AS reviews_per_month,
    texts[list_position(header, 'price')] AS price,
    texts[list_position(header, 'security_deposit')] AS security_deposit,
    texts[list_position(header, 'cleaning_fee')] AS cleaning_fee,
    texts[list_position(header, 'extra_people')] AS extra_people,
    texts[list_position(header, 'street')] AS street,
    texts[list_position(header, 'neighbourhood_cleansed')] AS neighbourhood_cleansed,
    texts[list_position(header, 'city')] AS city,
    texts[list_position(header, 'zipcode')] AS zipcode,
    decimals[list_position(header, 'latitude')] AS latitude,
    decimals[list_position(header, 'longitude')] AS longitude,
    wholes[list_position(header, 'host_id')] AS host_id,
    texts[list_position(header, 'host_since')] AS host_since,
    texts[list_position(header, 'host_response_rate')] AS host_response_rate,
    texts[list_position(header, 'host_is_superhost')] AS host_is_superhost,
    wholes[list_position(header, 'calculated_host_listings_count')] AS calculated_host_listings_count,
    texts[list_position(header, 'host_verifications')] AS host_verifications,
    texts[list_position(header, 'host_identity_verified')] AS host_identity_verified,
    min(days[list_position(header, 'last_scraped')]) OVER (PARTITION BY source_file) AS scraped_date
FROM accepted_records
WHERE kind = 'listings'
