SELECT book_id, title,
    (SELECT count(*) FROM loans WHERE loans.book_id = books.book_id) AS transaction_count
FROM books
ORDER BY transaction_count DESC, book_id
