-- The rows of the feature table fs_host_monthly.
-- uses: panel_features
SELECT
    id, year_month, host_months, host_neighbourhood, host_response_time, host_response_rate, host_acceptance_rate,
    host_is_superhost, host_listings_count, host_entire_homes, host_private_rooms, host_shared_rooms,
    host_verifications, host_has_profile_pic, host_identity_verified
FROM panel_features
