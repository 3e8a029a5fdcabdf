-- The four metrics of each sound run, rounded half to even to two places.
-- uses: run_metrics
SELECT run_id, metric, CASE WHEN abs(exact % 1) = 0.5 THEN 2 * round(exact / 2) ELSE round(exact) END / 100 AS value
FROM (
    SELECT run_id, unnest(['RMSE', 'MAE', 'MAPE', 'RMSLE']) AS metric, unnest([rmse, mae, mape, rmsle]) * 100 AS exact
    FROM run_metrics
    WHERE bad_rows = 0
)
