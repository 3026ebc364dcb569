SELECT book_id, title, count(*) AS borrow_count
FROM loans JOIN books USING (book_id)
GROUP BY ALL
ORDER BY borrow_count DESC, book_id
LIMIT 5
