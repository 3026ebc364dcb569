SELECT transaction_id, member_id, first_name, last_name, book_id, title, category,
    issue_date, due_date, return_date, status
FROM loans JOIN members USING (member_id) JOIN books USING (book_id)
WHERE status IN ('Pending', 'Overdue')
