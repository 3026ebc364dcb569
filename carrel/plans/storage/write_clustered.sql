WITH entries (layout, key_value, id) AS (
    SELECT 'books_by_author', lower(author), book_id FROM books
    UNION ALL SELECT 'books_by_title', lower(title), book_id FROM books
    UNION ALL SELECT 'loans_by_member', member_id::VARCHAR, transaction_id FROM loans
    UNION ALL SELECT 'loans_by_book', book_id::VARCHAR, transaction_id FROM loans
)
SELECT layout, key_value, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id
FROM entries
GROUP BY ALL
