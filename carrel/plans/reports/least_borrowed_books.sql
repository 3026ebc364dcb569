SELECT book_id, title,
    (SELECT count(*) FROM loans WHERE loans.book_id = books.book_id) AS borrow_count
FROM books
ORDER BY borrow_count, book_id
LIMIT 5
