-- The monthly errors of three naive forecasts.
-- uses: history_features
SELECT
    year_month, predictor, count(*) AS row_count, sqrt(avg((booked - pred) ** 2)) AS rmse,
    avg(abs(booked - pred)) AS mae, avg(abs(booked - pred) / (booked + 1)) AS mape,
    sqrt(avg((ln(1 + booked) - ln(1 + pred)) ** 2)) AS rmsle
FROM (
    UNPIVOT (SELECT year_month, booked, booked_lag_1, booked_lag_3, booked_lag1_ma3 FROM history_features)
    ON booked_lag_1, booked_lag_3, booked_lag1_ma3 INTO NAME predictor VALUE pred
)
GROUP BY ALL
