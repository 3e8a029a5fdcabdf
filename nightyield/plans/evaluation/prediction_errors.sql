-- Every prediction with its error and log error, which are null unless both values are finite.
SELECT
    *,
    coalesce(isfinite(actual) AND isfinite(pred), false) AS usable,
    usable AND id IS NOT NULL AND year_month IS NOT NULL AS sound,
    CASE WHEN usable THEN actual - pred END AS error,
    CASE WHEN usable THEN
        ln(1 + CASE WHEN actual <= -1 THEN -0.999999 ELSE actual END)
        - ln(1 + CASE WHEN pred <= -1 THEN -0.999999 ELSE pred END)
    END AS log_error
FROM run_predictions
