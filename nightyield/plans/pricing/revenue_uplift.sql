-- Revenue at the best and at the base prices, per month and neighbourhood.
-- uses: monotone_demand, history_features
SELECT
    year_month, neighbourhood, count(*) AS curves, count(*) FILTER (best > base) AS improved,
    sum(base) AS base_revenue, sum(best) AS best_revenue, (sum(best) - sum(base)) / nullif(sum(base), 0) AS uplift
FROM (SELECT id, year_month, max(revenue) AS base FROM monotone_demand WHERE price_rate = 1 GROUP BY ALL)
JOIN (SELECT id, year_month, max(revenue) AS best FROM monotone_demand GROUP BY ALL) USING (id, year_month)
LEFT JOIN history_features USING (id, year_month)
GROUP BY ALL
