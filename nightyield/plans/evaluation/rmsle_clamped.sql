-- The training metric per run and month.
-- uses: prediction_errors
SELECT
    run_id, year_month, count(*) FILTER (usable) AS used_rows, count(*) FILTER (NOT usable) AS skipped_rows,
    count(*) FILTER (usable AND pred <= -1) AS clamped_rows, sqrt(avg(log_error * log_error)) AS rmsle
FROM prediction_errors
GROUP BY ALL
