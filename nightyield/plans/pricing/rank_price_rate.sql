-- All winning prices ranked by their rate.
-- uses: best_price
SELECT id, year_month, price_rate, price, rank() OVER (ORDER BY price_rate DESC) AS ranking FROM best_price
