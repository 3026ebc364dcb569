SELECT book_id, title, total_copies, available_copies
FROM books
WHERE available_copies < total_copies
