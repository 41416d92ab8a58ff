-- First page of members, newest id first.
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY id DESC) AS position, id, name, current_load, total_spent
    FROM members
) p WHERE position BETWEEN 1 AND 10
