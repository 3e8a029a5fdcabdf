-- The rows of the feature table fs_cal_monthly.
-- uses: panel_features
SELECT
    id, year_month, max_minimum_nights, min_minimum_nights, min_maximum_nights, max_maximum_nights,
    avg_minimum_nights, avg_maximum_nights, calendar_updated, availability_60, availability_90, availability_365
FROM panel_features
