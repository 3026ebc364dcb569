SELECT row_no, 'title' AS column_name, book_id FROM book_imports WHERE title IS NULL
UNION ALL
SELECT row_no, 'publication_year', book_id FROM book_imports WHERE publication_year IS NULL
