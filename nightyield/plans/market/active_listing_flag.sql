-- The days since each listing-month's calendar was updated, and whether that is recent.
-- uses: panel
SELECT
    id, year_month, calendar_updated, booked,
    CASE
        WHEN wording = 'today' THEN 0
        WHEN wording = 'yesterday' THEN 1
        WHEN regexp_full_match(wording, '(a|\d{1,4}) (day|week|month)s? ago') THEN
            coalesce(try_cast(split_part(wording, ' ', 1) AS int), 1)
            * CASE split_part(wording, ' ', 2)[1] WHEN 'd' THEN 1 WHEN 'w' THEN 7 ELSE 30 END
    END AS days_since_update,
    wording != 'never' AND days_since_update <= 90 AS is_active
FROM (SELECT *, lower(trim(calendar_updated, ' ')) AS wording FROM panel)
