-- Type and filled cells of each panel column.
-- uses: panel
SELECT
    column_name,
    replace(replace(lower(data_type), 'varchar', 'string'), 'integer', 'int') AS data_type,
    (SELECT count(*) FROM panel) AS row_count,
    non_null_count,
    1 - non_null_count / nullif((SELECT count(*) FROM panel), 0) AS null_share
FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM panel) ON COLUMNS(*) INTO NAME column_name VALUE non_null_count)
JOIN (UNPIVOT (SELECT typeof(min(COLUMNS(*))) FROM panel) ON COLUMNS(*) INTO NAME column_name VALUE data_type)
    USING (column_name)
