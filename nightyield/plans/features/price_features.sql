-- The rows of the feature table fs_price_monthly.
-- uses: panel_features
SELECT
    id, year_month, txn_price, price_per_guest, security_deposit, cleaning_fee, extra_people, price_lag_1,
    price_lag_2, price_lag_3, price_minus_lag_1, price_minus_lag_2, price_minus_lag_3, price_ma_3, price_minus_ma_3
FROM panel_features
