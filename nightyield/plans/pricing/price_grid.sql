-- Eleven candidate prices per request, rounded half to even.
-- uses: latest_requests
SELECT * EXCLUDE (exact), CASE WHEN abs(exact % 1) = 0.5 THEN 2 * round(exact / 2) ELSE round(exact) END AS price
FROM (
    SELECT *, 1 + grid_pos * 0.1::double AS price_rate, price_rate * base_price AS exact
    FROM (SELECT id, year_month, unnest(range(11))::int AS grid_pos, base_price FROM latest_requests)
    WHERE base_price IS NOT NULL
)
