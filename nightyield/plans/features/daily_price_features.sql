-- Prices and fees per listing and night.
-- uses: trim_snapshots, panel
SELECT
    night.id, date, night.base_price, night.txn_price,
    night.txn_price / nullif(guests_included, 0) AS price_per_guest,
    try_cast(regexp_extract(regexp_replace(monthly_price, '[$,]', '', 'g'), '^ *(-?\d+(\.\d+)?) *$', 1) AS double)
        AS monthly_price,
    try_cast(regexp_extract(regexp_replace(weekly_price, '[$,]', '', 'g'), '^ *(-?\d+(\.\d+)?) *$', 1) AS double)
        AS weekly_price,
    security_deposit, cleaning_fee, extra_people
FROM trim_snapshots AS night
JOIN panel ON panel.id = night.id AND panel.year_month = strftime(date, '%Y-%m')
