SELECT member_id, first_name, last_name
FROM members
WHERE member_id IN (SELECT member_id FROM loans WHERE return_date > due_date)
