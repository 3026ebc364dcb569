SELECT member_id, first_name, last_name, book_id, title, category
FROM (FROM members ORDER BY member_id LIMIT 50), (FROM books ORDER BY book_id LIMIT 50)
ORDER BY member_id, book_id
LIMIT 50
