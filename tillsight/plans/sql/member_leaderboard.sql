-- Members by stored lifetime spend, unknown first.
SELECT row_number() OVER (ORDER BY total_spent DESC NULLS FIRST, id ASC) AS position,
       id, name, total_load, coffee, total_spent, last_spent
FROM members
