-- The most profitable points of each curve at three hosting costs.
-- uses: monotone_demand
SELECT *, revenue - booked::double * hosting_cost AS obj
FROM (SELECT *, unnest([20, 50, 100]) AS hosting_cost FROM monotone_demand)
QUALIFY rank() OVER (PARTITION BY id, year_month, hosting_cost ORDER BY obj DESC) = 1
