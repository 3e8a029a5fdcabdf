-- The first and the last ten of the ranked winning prices.
-- uses: rank_price_rate
SELECT 'top' AS side, row_number() OVER (ORDER BY ranking, id, year_month, price)::int AS position, *
FROM rank_price_rate
QUALIFY position <= 10
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY ranking DESC, id DESC, year_month DESC, price DESC)::int AS position, *
FROM rank_price_rate
QUALIFY position <= 10
