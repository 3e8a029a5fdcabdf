-- Each demand curve as one ordered series.
-- uses: monotone_demand
SELECT
    id, year_month, count(*)::int AS points,
    string_agg(whole_price || ':' || booked, ';' ORDER BY price, price_rate) AS curve,
    max(booked) AS max_booked,
    min(booked) AS min_booked,
    max(booked) = min(booked) AND count(DISTINCT price) > 1 AS inelastic
FROM (
    SELECT *, CASE WHEN abs(price % 1) = 0.5 THEN 2 * round(price / 2) ELSE round(price) END::hugeint AS whole_price
    FROM monotone_demand
)
GROUP BY ALL
