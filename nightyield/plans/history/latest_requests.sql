-- Each listing-month's newest request, with NaN and the infinities as null.
SELECT
    * EXCLUDE (
        bathrooms, bedrooms, beds, square_feet, avg_minimum_nights, avg_maximum_nights, host_response_rate,
        host_acceptance_rate, review_scores_rating, review_scores_accuracy, review_scores_cleanliness,
        review_scores_checkin, review_scores_communication, review_scores_location, review_scores_value,
        reviews_per_month, security_deposit, cleaning_fee, extra_people, txn_price, base_price
    ),
    list_filter([COLUMNS([
        'bathrooms', 'bedrooms', 'beds', 'square_feet', 'avg_minimum_nights', 'avg_maximum_nights',
        'host_response_rate', 'host_acceptance_rate', 'review_scores_rating', 'review_scores_accuracy',
        'review_scores_cleanliness', 'review_scores_checkin', 'review_scores_communication',
        'review_scores_location', 'review_scores_value', 'reviews_per_month', 'security_deposit', 'cleaning_fee',
        'extra_people', 'txn_price', 'base_price'
    ])], lambda number: isfinite(number))[1]
FROM price_requests
QUALIFY row_number() OVER (PARTITION BY id, year_month ORDER BY request_id DESC) = 1
