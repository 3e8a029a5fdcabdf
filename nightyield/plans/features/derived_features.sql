-- Every feature of the listing-months in anchored_months, which the including statement defines.
SELECT
    * EXCLUDE (property_type),
    CASE
        WHEN property_type IN ('loft', 'guest suite', 'condominium') THEN 'apartment'
        WHEN property_type IN (
            'townhouse', 'guesthouse', 'cottage', 'bungalow', 'cabin', 'tiny house', 'nature lodge', 'villa',
            'earth house', 'castle', 'treehouse', 'chalet', 'lighthouse'
        ) THEN 'house'
        WHEN property_type IN (
            'farm stay', 'bed and breakfast', 'barn', 'train', 'boat', 'camper/rv', 'tent', 'hut', 'kezhan (china)',
            'casa particular (cuba)', 'campsite', 'dome house', 'tipi'
        ) THEN 'other'
        WHEN property_type IN ('boutique hotel', 'serviced apartment', 'hotel', 'hostel', 'aparthotel') THEN 'serviced'
        ELSE property_type
    END AS property_type,
    coalesce(cancellation_policy LIKE '%luxury%', false)::int AS luxury_flag,
    neighbourhood_cleansed AS neighbourhood,
    txn_price / nullif(guests_included, 0) AS price_per_guest,
    lag(txn_price, 1) OVER by_month AS price_lag_1,
    lag(txn_price, 2) OVER by_month AS price_lag_2,
    lag(txn_price, 3) OVER by_month AS price_lag_3,
    txn_price - price_lag_1 AS price_minus_lag_1,
    txn_price - price_lag_2 AS price_minus_lag_2,
    txn_price - price_lag_3 AS price_minus_lag_3,
    CASE WHEN count(txn_price) OVER last_three = 3 THEN median(txn_price) OVER last_three END AS price_ma_3,
    txn_price - price_ma_3 AS price_minus_ma_3,
    lag(booked, 1) OVER by_month AS booked_lag_1,
    lag(booked, 3) OVER by_month AS booked_lag_3,
    booked_lag_1 - booked_lag_3 AS booked_lag1_minus_lag3,
    CASE WHEN count(booked) OVER three_before = 3 THEN median(booked) OVER three_before END AS booked_lag1_ma3,
    booked_lag_1 - booked_lag1_ma3 AS booked_lag1_minus_lag1ma3,
    CASE WHEN first_review IS NOT NULL THEN len(list_filter(
        range(1, abs(datediff('month', first_review, anchor)) + 1),
        lambda n: first_review + to_months(n::int) <= anchor OR first_review - to_months(n::int) >= anchor
    ))::int END AS month_since_first_review,
    CASE WHEN last_review IS NOT NULL THEN len(list_filter(
        range(1, abs(datediff('month', last_review, anchor)) + 1),
        lambda n: last_review + to_months(n::int) <= anchor OR last_review - to_months(n::int) >= anchor
    ))::int END AS month_since_last_review,
    CASE WHEN host_since IS NOT NULL THEN len(list_filter(
        range(1, abs(datediff('month', host_since, anchor)) + 1),
        lambda n: host_since + to_months(n::int) <= anchor OR host_since - to_months(n::int) >= anchor
    ))::int END AS host_months,
    year_month[6:7]::int AS month,
    quarter(anchor)::int AS quarter,
    year_month[1:4]::int AS year,
    strftime(anchor, '%m-%d') = '01-01' AS year_start,
    strftime(anchor, '%m-%d') = '12-31' AS year_end
FROM anchored_months
WINDOW
    by_month AS (PARTITION BY id ORDER BY year_month),
    last_three AS (PARTITION BY id ORDER BY year_month ROWS 2 PRECEDING),
    three_before AS (PARTITION BY id ORDER BY year_month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
