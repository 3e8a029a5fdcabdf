-- The requests, and the history rows that they do not replace.
-- uses: latest_visits, latest_requests
SELECT *, (year_month || '-01')::date AS anchor
FROM (
    SELECT * FROM latest_requests
    UNION ALL BY NAME
    SELECT * FROM latest_visits ANTI JOIN latest_requests USING (id, year_month)
)
