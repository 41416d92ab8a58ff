-- Members left after merging each repeated name into its lowest id.
WITH keep AS (SELECT name, min(id) AS keep_id, count(*) - 1 AS dropped FROM members GROUP BY name)
SELECT m.id, m.name, m.current_load, CAST(k.dropped AS INTEGER) AS dropped_count
FROM members m JOIN keep k ON m.name = k.name AND m.id = k.keep_id
