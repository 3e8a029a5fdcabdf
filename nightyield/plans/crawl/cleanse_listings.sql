-- The shown columns of the cleansed listings.
-- uses: cleansed_listings
SELECT
    id, scraped_date, property_type, room_type, accommodates, bathrooms, bed_type, amenities, instant_bookable,
    is_business_travel_ready, cancellation_policy, require_guest_profile_picture, require_guest_phone_verification,
    guests_included, min_minimum_nights, max_minimum_nights, min_maximum_nights, max_maximum_nights,
    avg_minimum_nights, avg_maximum_nights, calendar_last_scraped, first_review, last_review, price,
    security_deposit, cleaning_fee, extra_people, neighbourhood_cleansed, latitude, longitude, is_location_exact,
    host_id, host_since, host_response_rate, host_acceptance_rate, host_is_superhost, host_listings_count,
    host_entire_homes, host_private_rooms, host_shared_rooms, host_has_profile_pic, host_identity_verified,
    year_month, source_file
FROM cleansed_listings
