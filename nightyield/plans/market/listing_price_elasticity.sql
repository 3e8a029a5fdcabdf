-- Each listing's slope of log demand on log price.
-- uses: latest_visits
SELECT
    id, count(price) AS months,
    CASE WHEN months >= 3 AND count(DISTINCT price) > 1 THEN round(regr_slope(ln(1 + booked), ln(price)), 6) END
        AS elasticity
FROM (SELECT id, booked, CASE WHEN txn_price > 0 THEN txn_price END AS price FROM latest_visits)
GROUP BY id
