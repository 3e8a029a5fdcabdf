-- Every experiment with its counts and its next submission id.
SELECT
    experiment_id, coalesce(submissions, 0) AS submissions, coalesce(metrics, 0) AS metrics,
    coalesce(pending_runs, 0) AS pending_runs, coalesce(highest + 1, 1) AS next_submission_id
FROM (
    SELECT
        experiment_id, count(DISTINCT submission_id) AS submissions, count(DISTINCT metric) AS metrics,
        max(submission_id) AS highest
    FROM model_tracker
    GROUP BY ALL
)
FULL JOIN (SELECT experiment_id, count(*) AS pending_runs FROM model_runs GROUP BY ALL) USING (experiment_id)
