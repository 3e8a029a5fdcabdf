-- The history with every feature, anchored on the month's first day.
-- uses: latest_visits
WITH anchored_months AS (SELECT *, (year_month || '-01')::date AS anchor FROM latest_visits)
-- include: derived_features
