-- The rows of the feature table fs_booked_monthly.
-- uses: panel_features
SELECT
    id, year_month, booked, booked_lag_1, booked_lag_3, booked_lag1_minus_lag3, booked_lag1_ma3,
    booked_lag1_minus_lag1ma3
FROM panel_features
