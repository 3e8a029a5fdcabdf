-- The panel rows of the history and the request file, with empty text as null.
-- uses: panel
SELECT
    id, year_month, property_type, room_type, accommodates, bathrooms, bedrooms, beds, bed_type, square_feet,
    instant_bookable, guests_included, cancellation_policy, require_guest_profile_picture,
    require_guest_phone_verification, avg_minimum_nights, avg_maximum_nights, host_response_rate, host_since,
    host_acceptance_rate, host_is_superhost, host_listings_count, host_has_profile_pic, host_identity_verified,
    number_of_reviews, first_review, last_review, review_scores_rating, review_scores_accuracy,
    review_scores_cleanliness, review_scores_checkin, review_scores_communication, review_scores_location,
    review_scores_value, reviews_per_month, neighbourhood_cleansed, is_location_exact, security_deposit,
    cleaning_fee, extra_people, txn_price, base_price, booked,
    CASE WHEN year_month = '2020-06' THEN 'request' ELSE 'history' END AS file_role
FROM (
    SELECT * REPLACE (
        nullif(property_type, '') AS property_type,
        nullif(room_type, '') AS room_type,
        nullif(bed_type, '') AS bed_type,
        nullif(cancellation_policy, '') AS cancellation_policy,
        nullif(neighbourhood_cleansed, '') AS neighbourhood_cleansed
    )
    FROM panel
)
WHERE year_month BETWEEN '2020-03' AND '2020-06'
