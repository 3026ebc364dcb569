SELECT member_id, first_name, last_name, book_id, due_date
FROM loans JOIN members USING (member_id)
WHERE status = 'Overdue' AND due_date < DATE '2025-07-01'
