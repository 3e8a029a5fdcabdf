-- The points with the highest revenue on each curve.
-- uses: monotone_demand
SELECT *, revenue AS obj
FROM monotone_demand
QUALIFY rank() OVER (PARTITION BY id, year_month ORDER BY revenue DESC) = 1
