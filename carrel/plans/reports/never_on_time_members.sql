SELECT member_id, first_name, last_name
FROM members m
WHERE EXISTS (FROM loans l WHERE l.member_id = m.member_id AND return_date > due_date)
    AND NOT EXISTS (FROM loans l WHERE l.member_id = m.member_id AND return_date <= due_date)
