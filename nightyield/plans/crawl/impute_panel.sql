-- The panel's sizes, prices, fees and rates, with nulls filled from the listing's past, its peers or its month.
-- uses: panel
WITH
cells AS (
    FROM (
        SELECT
            id, year_month, neighbourhood_cleansed, room_type, bathrooms, bedrooms, beds, square_feet, base_price,
            txn_price, security_deposit, cleaning_fee, extra_people, host_response_rate, host_acceptance_rate,
            review_scores_rating
        FROM panel
    )
    UNPIVOT INCLUDE NULLS (own FOR name IN (COLUMNS(* EXCLUDE (id, year_month, neighbourhood_cleansed, room_type))))
),
sources AS (
    SELECT
        id, year_month, name, own,
        lag(own IGNORE NULLS) OVER (PARTITION BY id, name ORDER BY year_month) AS earlier,
        CASE WHEN neighbourhood_cleansed IS NOT NULL AND room_type IS NOT NULL
            THEN median(own) OVER (PARTITION BY name, year_month, neighbourhood_cleansed, room_type)
        END AS peers,
        median(own) OVER (PARTITION BY name, year_month) AS everyone
    FROM cells
),
counts AS (
    SELECT
        id, year_month,
        count_if(own IS NULL AND earlier IS NOT NULL)::int AS from_listing,
        count_if(coalesce(own, earlier) IS NULL AND peers IS NOT NULL)::int AS from_peers,
        count_if(coalesce(own, earlier, peers) IS NULL AND everyone IS NOT NULL)::int AS from_month,
        count_if(coalesce(own, earlier, peers, everyone) IS NULL)::int AS still_missing
    FROM sources
    GROUP BY ALL
),
filled AS (
    FROM (SELECT id, year_month, name, coalesce(own, earlier, peers, everyone) AS value FROM sources)
    PIVOT (
        any_value(value) FOR name IN (
            bathrooms, bedrooms, beds, square_feet, base_price, txn_price, security_deposit, cleaning_fee,
            extra_people, host_response_rate, host_acceptance_rate, review_scores_rating
        )
    )
)
FROM filled JOIN counts USING (id, year_month)
