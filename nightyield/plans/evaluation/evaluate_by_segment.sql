-- Each sound run's errors by neighbourhood and by room type.
-- uses: prediction_errors, run_metrics, history_features
SELECT
    run_id, dimension, segment, count(*) AS row_count, count(*) FILTER (error > 0) AS underestimates,
    sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae, sqrt(avg(log_error * log_error)) AS rmsle
FROM (
    SELECT
        run_id, error, log_error,
        unnest(['neighbourhood', 'room_type']) AS dimension, unnest([neighbourhood, room_type]) AS segment
    FROM prediction_errors
    LEFT JOIN history_features USING (id, year_month)
    WHERE run_id IN (SELECT run_id FROM run_metrics WHERE bad_rows = 0)
)
GROUP BY ALL
