SELECT book_id, title, category, available_copies
FROM books
WHERE available_copies > 0
