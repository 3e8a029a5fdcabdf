-- Each candidate with the least nights scored at or below its price, and its revenue.
WITH points AS (
    SELECT *, CASE WHEN isfinite(pred) AND pred > 0 THEN least(floor(pred), 2147483647) ELSE 0 END::int AS nights
    FROM candidate_scores
    WHERE isfinite(price)
)
SELECT * EXCLUDE (exact), CASE WHEN abs(exact % 1) = 0.5 THEN 2 * round(exact / 2) ELSE round(exact) END AS revenue
FROM (
    SELECT DISTINCT
        id, year_month, price_rate, price,
        min(nights) OVER (PARTITION BY id, year_month ORDER BY price RANGE UNBOUNDED PRECEDING) AS booked,
        price * booked AS exact
    FROM points
)
