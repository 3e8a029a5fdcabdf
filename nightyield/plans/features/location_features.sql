-- The rows of the feature table fs_location_monthly.
-- uses: panel_features
SELECT
    id, year_month, street, neighbourhood, city, state, zipcode, smart_location, country, latitude, longitude,
    is_location_exact
FROM panel_features
