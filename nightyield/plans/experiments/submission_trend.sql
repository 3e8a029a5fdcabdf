-- Each experiment's metrics from submission to submission.
-- uses: submission_leaderboard
SELECT
    experiment_id, metric, submission_id, row_number() OVER in_order AS position, value, comment,
    lag(value) OVER in_order AS previous_value, min(value) OVER in_order AS best_so_far
FROM (
    SELECT experiment_id, metric, submission_id, value, min(comment) AS comment
    FROM submission_leaderboard
    JOIN model_tracker USING (experiment_id, metric, submission_id, value)
    GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY experiment_id, metric ORDER BY submission_id)
