SELECT book_id, available_copies,
    count(*) FILTER (status IN ('Pending', 'Overdue')) AS active_loans,
    total_copies - active_loans AS expected_copies,
    available_copies - expected_copies AS gap
FROM books LEFT JOIN loans USING (book_id)
GROUP BY book_id, available_copies, total_copies
HAVING gap IS DISTINCT FROM 0
