-- The unrounded metrics of every run; null for a run with a bad row.
-- uses: prediction_errors
SELECT
    run_id, count(*) AS row_count, count(*) FILTER (NOT sound) AS bad_rows,
    CASE WHEN bad_rows = 0 THEN sqrt(avg(error * error)) END AS rmse,
    CASE WHEN bad_rows = 0 THEN avg(abs(error)) END AS mae,
    CASE WHEN bad_rows = 0 AND bool_and(actual != -1) THEN avg(abs(error / (actual + 1))) END AS mape,
    CASE WHEN bad_rows = 0 THEN sqrt(avg(log_error * log_error)) END AS rmsle
FROM prediction_errors
GROUP BY run_id
