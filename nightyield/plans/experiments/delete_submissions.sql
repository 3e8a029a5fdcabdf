-- The ledger rows that the requests remove, and the requests that match nothing.
SELECT *, CASE WHEN datetime IS NULL THEN 'not_found' ELSE 'deleted' END AS status
FROM (SELECT DISTINCT experiment_id, submission_id FROM tracker_deletions)
LEFT JOIN model_tracker USING (experiment_id, submission_id)
