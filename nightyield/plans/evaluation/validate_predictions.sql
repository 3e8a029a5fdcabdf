-- The faults and the status of every run.
SELECT
    run_id,
    run_id IN (SELECT run_id FROM model_runs) AS registered,
    count(present) AS row_count,
    row_count - count(id) AS null_ids,
    row_count - count(year_month) AS null_months,
    row_count - count(*) FILTER (isfinite(actual)) AS bad_actuals,
    row_count - count(*) FILTER (isfinite(pred)) AS bad_preds,
    CASE
        WHEN row_count = 0 THEN 'empty'
        WHEN greatest(null_ids, null_months, bad_actuals, bad_preds) > 0 THEN 'rejected'
        ELSE 'ok'
    END AS status
FROM (SELECT run_id FROM model_runs UNION SELECT run_id FROM run_predictions)
LEFT JOIN (SELECT *, true AS present FROM run_predictions) USING (run_id)
GROUP BY run_id
