-- The history-based features of every candidate price.
-- uses: price_grid, continued_history
SELECT
    id, year_month, grid_pos, price_rate, price AS txn_price,
    price / nullif(guests_included, 0) AS price_per_guest,
    price_lag_1, price_lag_2, price_lag_3,
    price - price_lag_1 AS price_minus_lag_1,
    price - price_lag_2 AS price_minus_lag_2,
    price - price_lag_3 AS price_minus_lag_3,
    middle AS price_ma_3,
    price - middle AS price_minus_ma_3,
    booked_lag_1, booked_lag_3, booked_lag1_minus_lag3, booked_lag1_ma3, booked_lag1_minus_lag1ma3
FROM (
    SELECT
        *,
        CASE WHEN price_lag_1 + price_lag_2 IS NOT NULL THEN list_median([price, price_lag_1, price_lag_2]) END
            AS middle
    FROM price_grid
    JOIN (
WITH anchored_months AS (
    SELECT * REPLACE (CASE WHEN request_id IS NULL THEN txn_price ELSE base_price END AS txn_price)
    FROM continued_history
)
-- include: derived_features
    ) USING (id, year_month)
)
