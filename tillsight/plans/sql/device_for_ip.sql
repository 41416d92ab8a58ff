-- IMEI of the lowest-id enabled entry at each request's IP.
WITH req AS (SELECT DISTINCT request_id, ip FROM access_log),
by_ip AS (SELECT trim(ip) AS ip, arg_min(imei, id) AS imei FROM whitelist
          WHERE enabled = true AND ip IS NOT NULL GROUP BY trim(ip))
SELECT r.request_id, r.ip, b.imei
FROM req r LEFT JOIN by_ip b ON (CASE WHEN r.ip = '::1' THEN '127.0.0.1'
            WHEN position('::ffff:' IN r.ip) > 0 THEN split_part(r.ip, '::ffff:', -1)
            ELSE r.ip END) = b.ip
