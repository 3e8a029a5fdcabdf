-- The panel with every feature, anchored on the snapshot date.
-- uses: panel
WITH anchored_months AS (SELECT *, scraped_date AS anchor FROM panel)
-- include: derived_features
