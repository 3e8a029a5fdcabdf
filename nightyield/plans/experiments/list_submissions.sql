-- The ledger rows with their submission's position and their time parsed.
SELECT
    experiment_id, submission_id,
    dense_rank() OVER (PARTITION BY experiment_id ORDER BY submission_id) AS position,
    CASE WHEN strftime(parsed, '%d/%m/%Y %H:%M:%S') = datetime THEN parsed END AS submitted_at,
    comment, metric, value
FROM (SELECT *, try_strptime(datetime, '%d/%m/%Y %H:%M:%S') AS parsed FROM model_tracker)
