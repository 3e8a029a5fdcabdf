-- The share of the winning prices per rate and per bin.
-- uses: best_price
SELECT *, sum(share) OVER (PARTITION BY bin) AS bin_share
FROM (
    SELECT
        price_rate, count(*) AS winners, count(*) / (SELECT count(*) FROM best_price) AS share,
        least(9, greatest(0, floor((price_rate - 1) * 10 + 0.000001)))::int AS bin
    FROM best_price
    GROUP BY price_rate
)
