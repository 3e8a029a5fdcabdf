-- The ledger after the sound, registered runs were submitted.
-- uses: evaluate_predictions
SELECT * FROM model_tracker
UNION ALL
SELECT
    experiment_id,
    coalesce(highest, 0) + dense_rank() OVER (PARTITION BY experiment_id ORDER BY finished_at, run_id),
    strftime(finished_at, '%d/%m/%Y %H:%M:%S'), comment, metric, value
FROM model_runs
JOIN evaluate_predictions USING (run_id)
LEFT JOIN (SELECT experiment_id, max(submission_id) AS highest FROM model_tracker GROUP BY ALL) USING (experiment_id)
