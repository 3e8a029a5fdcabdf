-- The shown columns of the training table.
-- uses: panel_features
SELECT
    id, year_month, property_type, room_type, bed_type, square_feet, instant_bookable, guests_included,
    cancellation_policy, require_guest_profile_picture, require_guest_phone_verification, luxury_flag,
    avg_minimum_nights, avg_maximum_nights, host_months, number_of_reviews, month_since_first_review,
    month_since_last_review, booked, booked_lag_1, booked_lag_3, booked_lag1_minus_lag3, booked_lag1_ma3,
    booked_lag1_minus_lag1ma3, neighbourhood, is_location_exact, month, quarter, year, year_start, year_end,
    txn_price, price_per_guest, security_deposit, cleaning_fee, extra_people, price_lag_1, price_lag_2, price_lag_3,
    price_minus_lag_1, price_minus_lag_2, price_minus_lag_3, price_ma_3, price_minus_ma_3
FROM panel_features
