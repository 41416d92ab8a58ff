-- Valid addMember messages whose exact name is new, first seq per name.
WITH m AS (SELECT DISTINCT ON (seq) seq, ts, action, body FROM commands WHERE action IN ('addMember') AND json_valid(body) AND json_type(body) = 'OBJECT'),
v AS (
    SELECT *, CASE WHEN json_type(body, '$.name') = 'VARCHAR' THEN body ->> '$.name' END AS name FROM m
),
valid AS (
    SELECT * FROM v
    WHERE name IS NOT NULL AND name <> '' AND NOT (json_type(body, '$.date_joined') IS NOT NULL AND json_type(body, '$.date_joined') <> 'NULL' AND (CASE WHEN json_type(body, '$.date_joined') = 'VARCHAR' AND regexp_full_match(body ->> '$.date_joined', '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN TRY_CAST(body ->> '$.date_joined' AS TIMESTAMP) END) IS NULL) AND NOT (json_type(body, '$.last_spent') IS NOT NULL AND json_type(body, '$.last_spent') <> 'NULL' AND (CASE WHEN json_type(body, '$.last_spent') = 'VARCHAR' AND regexp_full_match(body ->> '$.last_spent', '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN TRY_CAST(body ->> '$.last_spent' AS TIMESTAMP) END) IS NULL)
),
kept AS (
    SELECT * FROM valid a
    WHERE name NOT IN (SELECT name FROM members)
      AND seq = (SELECT min(b.seq) FROM valid b WHERE b.name = a.name)
)
SELECT seq, name, CASE WHEN json_type(body, '$.date_joined') = 'VARCHAR' AND regexp_full_match(body ->> '$.date_joined', '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN TRY_CAST(body ->> '$.date_joined' AS TIMESTAMP) END AS date_joined, CASE WHEN json_type(body, '$.last_spent') = 'VARCHAR' AND regexp_full_match(body ->> '$.last_spent', '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?') THEN TRY_CAST(body ->> '$.last_spent' AS TIMESTAMP) END AS last_spent,
       coalesce(CAST(round(CASE WHEN json_type(body, '$.total_load') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.total_load' AS DECIMAL(38,10)) WHEN json_type(body, '$.total_load') = 'VARCHAR' THEN TRY_CAST(body ->> '$.total_load' AS DECIMAL(38,10)) END, 2) AS DECIMAL(20,2)), 0) AS total_load,
       coalesce(CAST(round(CASE WHEN json_type(body, '$.coffee') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.coffee' AS DECIMAL(38,10)) WHEN json_type(body, '$.coffee') = 'VARCHAR' THEN TRY_CAST(body ->> '$.coffee' AS DECIMAL(38,10)) END, 2) AS DECIMAL(20,2)), 0) AS coffee,
       coalesce(CAST(round(CASE WHEN json_type(body, '$.total_spent') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.total_spent' AS DECIMAL(38,10)) WHEN json_type(body, '$.total_spent') = 'VARCHAR' THEN TRY_CAST(body ->> '$.total_spent' AS DECIMAL(38,10)) END, 2) AS DECIMAL(20,2)), 0) AS total_spent,
       coalesce(CAST(round(CASE WHEN json_type(body, '$.current_load') IN ('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'UHUGEINT') THEN TRY_CAST(body ->> '$.current_load' AS DECIMAL(38,10)) WHEN json_type(body, '$.current_load') = 'VARCHAR' THEN TRY_CAST(body ->> '$.current_load' AS DECIMAL(38,10)) END, 2) AS DECIMAL(20,2)), 0) AS current_load
FROM kept
