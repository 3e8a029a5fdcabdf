-- The submissions of every experiment ranked on every metric.
SELECT
    *,
    rank() OVER (PARTITION BY experiment_id, metric ORDER BY value) AS ranking,
    count(*) OVER (PARTITION BY experiment_id, metric) AS entrants
FROM (
    SELECT experiment_id, metric, submission_id, min(value) AS value
    FROM model_tracker
    WHERE metric IS NOT NULL AND isfinite(value)
    GROUP BY ALL
)
