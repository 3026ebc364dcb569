SELECT book_id, count(DISTINCT seq) AS restocked,
    (books.available_copies + restocked)::INT AS available_copies
FROM loan_changes JOIN books USING (book_id)
WHERE op = 'update' AND old_row.status <> 'Returned' AND new_row.status = 'Returned'
GROUP BY book_id, books.available_copies
