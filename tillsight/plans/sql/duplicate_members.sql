-- Exact member names held by two or more members.
SELECT name, count(*) AS members FROM members GROUP BY name HAVING count(*) >= 2
