-- Missing cells, non-zero cells and the mean of each position of the feature vector, per set.
-- uses: history_features, split_train_val_test, indicators
WITH
model_rows AS (FROM history_features JOIN split_train_val_test USING (id, year_month)),
numbers AS (
    SELECT unnest(names) AS feature, generate_subscripts(names, 1) - 1 AS position
    FROM (SELECT [
        'accommodates', 'bathrooms', 'bedrooms', 'beds', 'square_feet', 'instant_bookable', 'guests_included',
        'require_guest_profile_picture', 'require_guest_phone_verification', 'luxury_flag', 'avg_minimum_nights',
        'avg_maximum_nights', 'host_months', 'host_response_rate', 'host_acceptance_rate', 'host_is_superhost',
        'host_listings_count', 'host_has_profile_pic', 'host_identity_verified', 'number_of_reviews',
        'month_since_first_review', 'month_since_last_review', 'review_scores_rating', 'review_scores_accuracy',
        'review_scores_cleanliness', 'review_scores_checkin', 'review_scores_communication',
        'review_scores_location', 'review_scores_value', 'reviews_per_month', 'booked_lag_1', 'booked_lag_3',
        'booked_lag1_minus_lag3', 'booked_lag1_ma3', 'booked_lag1_minus_lag1ma3', 'is_location_exact', 'month',
        'quarter', 'year', 'year_start', 'year_end', 'txn_price', 'price_per_guest', 'security_deposit',
        'cleaning_fee', 'extra_people', 'price_lag_1', 'price_lag_2', 'price_lag_3', 'price_minus_lag_1',
        'price_minus_lag_2', 'price_minus_lag_3', 'price_ma_3', 'price_minus_ma_3'
    ] AS names)
),
cells AS (
    SELECT split, position, feature, cell
    FROM (SELECT split, try_cast(COLUMNS(* EXCLUDE (split)) AS double) FROM model_rows)
        UNPIVOT INCLUDE NULLS (cell FOR feature IN (COLUMNS(* EXCLUDE (split))))
    JOIN numbers USING (feature)
    UNION ALL
    SELECT split, 54 + slot, category || '=' || value, (seen IS NOT DISTINCT FROM value)::double
    FROM (SELECT split, property_type, room_type, bed_type, cancellation_policy, neighbourhood FROM model_rows)
        UNPIVOT INCLUDE NULLS (seen FOR category IN (COLUMNS(* EXCLUDE (split))))
    JOIN indicators USING (category)
)
SELECT
    split, position::int AS position, feature, count(*) - count(cell) AS missing_count,
    count(*) FILTER (cell != 0) AS nonzero_count, avg(cell) AS mean_value
FROM cells
GROUP BY ALL
