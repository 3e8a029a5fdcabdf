-- Supply, occupancy, median price and revenue per month and neighbourhood.
-- uses: trim_snapshots, panel
SELECT
    year_month, neighbourhood_cleansed AS neighbourhood, count(DISTINCT night.id) AS listings,
    count(DISTINCT host_id) AS hosts, count(*) AS nights, count(*) FILTER (night.booked = 1) AS booked_nights,
    avg(night.booked) AS occupancy, median(night.txn_price) AS median_price,
    coalesce(sum(night.txn_price) FILTER (night.booked = 1), 0) AS revenue
FROM trim_snapshots AS night
JOIN panel ON panel.id = night.id AND panel.year_month = strftime(date, '%Y-%m')
GROUP BY ALL
