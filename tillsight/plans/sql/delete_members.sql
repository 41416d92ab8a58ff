-- Members left after deleting the default id list.
SELECT id, name FROM members WHERE id NOT IN (1, 2, 3, 3, 10, 25, 999999999)
