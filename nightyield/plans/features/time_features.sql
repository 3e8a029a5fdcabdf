-- The rows of the feature table fs_time_monthly.
-- uses: panel_features
SELECT
    id, year_month, month, quarter, year, year_start, year_end
FROM panel_features
