-- Every record of the calendar, listings and history files as a list of cells; the header is number 1.
SELECT
    file_name,
    regexp_extract(file_name, '^(calendar|listings|history)') AS kind,
    number,
    list_transform(
        regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1),
        lambda field: CASE WHEN field[1] = '"' THEN replace(field[2:-2], '""', '"') ELSE field END
    ) AS cells
FROM (
    SELECT file_name, unnest(records) AS record, generate_subscripts(records, 1) AS number
    FROM (
        SELECT
            file_name,
            regexp_extract_all(ltrim(body, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS found,
            CASE WHEN len(found) = 0 THEN [''] ELSE found END AS records
        FROM snapshot_files
        WHERE regexp_full_match(file_name, '(calendar|listings|history).*\.csv')
    )
)
