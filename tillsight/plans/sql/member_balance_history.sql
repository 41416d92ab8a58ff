-- Every usable uploaded balance with the members whose lower-cased name it matches.
WITH parsed AS (
    SELECT file, row_no, name, lower(name) AS key,
           regexp_extract(regexp_replace(coalesce(balance, ''), '[^0-9.\-]', '', 'g'),
                          '^-?([0-9]+\.?[0-9]*|\.[0-9]+)', 0) AS lead,
           balance, balance_is_number
    FROM sheet_rows
),
usable AS (
    SELECT key, file, row_no, CAST(round(CAST(lead AS DECIMAL(38,10)), 2) AS DECIMAL(20,2)) AS balance
    FROM parsed
    WHERE name IS NOT NULL AND trim(name) <> '' AND lead <> ''
      AND NOT (balance_is_number IS TRUE AND TRY_CAST(balance AS DECIMAL(38,10)) = 0)
)
SELECT m.id AS member_id, m.name, u.file, u.row_no, u.balance
FROM members m JOIN usable u ON lower(m.name) = u.key
