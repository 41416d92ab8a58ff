-- Members after applying the latest usable sheet balance per lower-cased name.
WITH parsed AS (
    SELECT file, row_no, name, lower(name) AS key,
           regexp_extract(regexp_replace(coalesce(balance, ''), '[^0-9.\-]', '', 'g'),
                          '^-?([0-9]+\.?[0-9]*|\.[0-9]+)', 0) AS lead,
           balance, balance_is_number
    FROM sheet_rows
),
usable AS (
    SELECT key, file, row_no, round(CAST(lead AS DECIMAL(38,10)), 2) AS value
    FROM parsed
    WHERE name IS NOT NULL AND trim(name) <> '' AND lead <> ''
      AND NOT (balance_is_number IS TRUE AND TRY_CAST(balance AS DECIMAL(38,10)) = 0)
),
latest AS (SELECT key, arg_max(value, (file, row_no)) AS value FROM usable GROUP BY key)
SELECT m.id, m.name,
       CAST(CASE WHEN l.key IS NOT NULL THEN l.value ELSE m.current_load END AS DECIMAL(20,2)) AS current_load,
       l.key IS NOT NULL AS updated
FROM members m LEFT JOIN latest l ON lower(m.name) = l.key
