-- Allow-list decision per request.
WITH req AS (SELECT DISTINCT request_id, ip, imei FROM access_log),
allow AS (
    SELECT DISTINCT 'imei' AS key_kind, trim(imei) AS key FROM whitelist WHERE enabled = true
    UNION
    SELECT DISTINCT 'ip', trim(ip) FROM whitelist WHERE enabled = true AND ip IS NOT NULL
),
keyed AS (
    SELECT request_id,
           CASE WHEN imei IS NOT NULL AND imei <> '' THEN 'imei' ELSE 'ip' END AS key_kind,
           CASE WHEN imei IS NOT NULL AND imei <> '' THEN imei ELSE CASE WHEN ip = '::1' THEN '127.0.0.1'
            WHEN position('::ffff:' IN ip) > 0 THEN split_part(ip, '::ffff:', -1)
            ELSE ip END END AS key
    FROM req
)
SELECT k.request_id, k.key_kind, a.key IS NOT NULL AS allowed
FROM keyed k LEFT JOIN allow a ON k.key_kind = a.key_kind AND k.key = a.key
