-- The shown columns of the eight feature tables.
-- uses: panel_features
SELECT
    id, year_month, property_type, room_type, accommodates, amenities, instant_bookable, guests_included,
    cancellation_policy, luxury_flag, txn_price, price_per_guest, cleaning_fee, price_lag_1, price_lag_2,
    price_lag_3, price_minus_lag_1, price_minus_lag_2, price_minus_lag_3, price_ma_3, price_minus_ma_3,
    min_minimum_nights, avg_minimum_nights, calendar_updated, availability_365, booked, booked_lag_1, booked_lag_3,
    booked_lag1_minus_lag3, booked_lag1_ma3, booked_lag1_minus_lag1ma3, month_since_first_review,
    month_since_last_review, review_scores_rating, neighbourhood, zipcode, host_months, host_response_rate,
    host_listings_count, month, quarter, year, year_start, year_end
FROM panel_features
