-- The typed records of the acceptable history files.
-- uses: accepted_records
SELECT
    source_file,
    wholes[list_position(header, 'ID')] AS id,
    texts[list_position(header, 'YEAR_MONTH')] AS year_month,
    texts[list_position(header, 'PROPERTY_TYPE')] AS property_type,
    texts[list_position(header, 'ROOM_TYPE')] AS room_type,
    wholes[list_position(header, 'ACCOMMODATES')] AS accommodates,
    decimals[list_position(header, 'BATHROOMS')] AS bathrooms,
    decimals[list_position(header, 'BEDROOMS')] AS bedrooms,
    decimals[list_position(header, 'BEDS')] AS beds,
    texts[list_position(header, 'BED_TYPE')] AS bed_type,
    decimals[list_position(header, 'SQUARE_FEET')] AS square_feet,
    try_cast(wholes[list_position(header, 'INSTANT_BOOKABLE')] AS int) AS instant_bookable,
    wholes[list_position(header, 'GUESTS_INCLUDED')] AS guests_included,
    texts[list_position(header, 'CANCELLATION_POLICY')] AS cancellation_policy,
    try_cast(wholes[list_position(header, 'REQUIRE_GUEST_PROFILE_PICTURE')] AS int) AS require_guest_profile_picture,
    try_cast(wholes[list_position(header, 'REQUIRE_GUEST_PHONE_VERIFICATION')] AS int)
        AS require_guest_phone_verification,
    decimals[list_position(header, 'AVG_MINIMUM_NIGHTS')] AS avg_minimum_nights,
    decimals[list_position(header, 'AVG_MAXIMUM_NIGHTS')] AS avg_maximum_nights,
    decimals[list_position(header, 'HOST_RESPONSE_RATE')] AS host_response_rate,
    days[list_position(header, 'HOST_SINCE')] AS host_since,
    decimals[list_position(header, 'HOST_ACCEPTANCE_RATE')] AS host_acceptance_rate,
    try_cast(wholes[list_position(header, 'HOST_IS_SUPERHOST')] AS int) AS host_is_superhost,
    wholes[list_position(header, 'HOST_LISTINGS_COUNT')] AS host_listings_count,
    try_cast(wholes[list_position(header, 'HOST_HAS_PROFILE_PIC')] AS int) AS host_has_profile_pic,
    try_cast(wholes[list_position(header, 'HOST_IDENTITY_VERIFIED')] AS int) AS host_identity_verified,
    wholes[list_position(header, 'NUMBER_OF_REVIEWS')] AS number_of_reviews,
    days[list_position(header, 'FIRST_REVIEW')] AS first_review,
    days[list_position(header, 'LAST_REVIEW')] AS last_review,
    decimals[list_position(header, 'REVIEW_SCORES_RATING')] AS review_scores_rating,
    decimals[list_position(header, 'REVIEW_SCORES_ACCURACY')] AS review_scores_accuracy,
    decimals[list_position(header, 'REVIEW_SCORES_CLEANLINESS')] AS review_scores_cleanliness,
    decimals[list_position(header, 'REVIEW_SCORES_CHECKIN')] AS review_scores_checkin,
    decimals[list_position(header, 'REVIEW_SCORES_COMMUNICATION')] AS review_scores_communication,
    decimals[list_position(header, 'REVIEW_SCORES_LOCATION')] AS review_scores_location,
    decimals[list_position(header, 'REVIEW_SCORES_VALUE')] AS review_scores_value,
    decimals[list_position(header, 'REVIEWS_PER_MONTH')] AS reviews_per_month,
    texts[list_position(header, 'NEIGHBOURHOOD_CLEANSED')] AS neighbourhood_cleansed,
    try_cast(wholes[list_position(header, 'IS_LOCATION_EXACT')] AS int) AS is_location_exact,
    decimals[list_position(header, 'SECURITY_DEPOSIT')] AS security_deposit,
    decimals[list_position(header, 'CLEANING_FEE')] AS cleaning_fee,
    decimals[list_position(header, 'EXTRA_PEOPLE')] AS extra_people,
    decimals[list_position(header, 'TXN_PRICE')] AS txn_price,
    wholes[list_position(header, 'BOOKED')] AS booked
FROM accepted_records
WHERE kind = 'history'
