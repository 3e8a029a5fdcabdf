-- The data records of the acceptable files, with their file's header and every cell read as each type.
-- uses: delivered_records, validate_files
SELECT
    data.file_name AS source_file,
    data.kind,
    head.cells AS header,
    list_transform(data.cells, lambda c: nullif(c, '')) AS texts,
    list_transform(data.cells, lambda c: try_cast(regexp_extract(c, '^ *(-?\d+(\.\d+)?) *$', 1) AS double)) AS decimals,
    list_transform(data.cells, lambda c: try_cast(regexp_extract(c, '^ *(-?\d+)(\.0+)? *$', 1) AS bigint)) AS wholes,
    list_transform(
        data.cells, lambda c: CASE WHEN strftime(try_cast(c AS date), '%Y-%m-%d') = c THEN try_cast(c AS date) END
    ) AS days
FROM delivered_records AS data
JOIN delivered_records AS head ON head.file_name = data.file_name AND head.number = 1
WHERE data.number > 1 AND data.file_name IN (SELECT file_name FROM validate_files WHERE status = 'ok')
