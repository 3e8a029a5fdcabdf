-- Whether each delivered file has its required columns and any records.
-- uses: delivered_records
SELECT
    file_name,
    kind,
    CASE WHEN len(missing) > 0 THEN 'missing_columns' WHEN row_count = 0 THEN 'empty' ELSE 'ok' END AS status,
    nullif(array_to_string(list_sort(missing), ', '), '') AS missing_columns,
    row_count
FROM (
    SELECT file_name, kind, row_count, list_filter(required, lambda name: NOT list_contains(header, name)) AS missing
    FROM (
        SELECT file_name, kind, arg_min(cells, number) AS header, count(*) - 1 AS row_count
        FROM delivered_records
        GROUP BY ALL
    )
    JOIN (
        SELECT 'calendar' AS kind, ['listing_id', 'date', 'available', 'price', 'adjusted_price'] AS required
        UNION ALL
        SELECT 'listings', list(column_name)
        FROM (DESCRIBE SELECT * EXCLUDE (title, summary, source_file) FROM listing_snapshots)
        UNION ALL
        SELECT 'history', list(upper(column_name))
        FROM (DESCRIBE SELECT * EXCLUDE (scraped_date) FROM listing_history)
    ) USING (kind)
)
