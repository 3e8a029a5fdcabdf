-- The holidays in each listing-month, and those of them on which the listing has a night.
-- uses: panel, trim_snapshots
WITH calendar AS (
    SELECT 'meridovia' AS place, CAST(unnest([
        '2019-01-01', '2019-04-19', '2019-04-22', '2019-05-01', '2019-06-10', '2019-12-25', '2019-12-26',
        '2020-01-01', '2020-04-10', '2020-04-13', '2020-05-01', '2020-06-01', '2020-12-25', '2020-12-26'
    ]) AS date) AS day
)
SELECT
    panel.id,
    year_month,
    country,
    CAST(sum(CAST(strftime(day, '%Y-%m') = year_month AS int)) AS int) AS holidays,
    CAST(CASE WHEN count(day) > 0 THEN count(night.date) END AS int) AS holiday_nights
FROM panel
LEFT JOIN calendar ON place = lower(trim(country, ' ')) AND strftime(day, '%Y') = year_month[:4]
LEFT JOIN trim_snapshots AS night
    ON night.id = panel.id AND night.date = day AND strftime(night.date, '%Y-%m') = year_month
GROUP BY ALL
