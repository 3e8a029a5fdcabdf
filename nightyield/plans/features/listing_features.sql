-- The rows of the feature table fs_list_monthly.
-- uses: panel_features
SELECT
    id, year_month, property_type, room_type, accommodates, bathrooms, bedrooms, beds, bed_type, amenities,
    square_feet, instant_bookable, is_business_travel_ready, guests_included, cancellation_policy,
    require_guest_profile_picture, require_guest_phone_verification, luxury_flag
FROM panel_features
