-- The ledger rows with each experiment's lowest RMSLE.
SELECT *
FROM model_tracker
WHERE lower(metric) = 'rmsle' AND NOT isnan(value)
QUALIFY rank() OVER (PARTITION BY experiment_id ORDER BY value) = 1
