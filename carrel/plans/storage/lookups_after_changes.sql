WITH deciding AS (
    FROM loan_changes
    WHERE op = 'delete' OR (op IN ('insert', 'update') AND new_row IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
), merged AS (
    SELECT * FROM loans WHERE transaction_id NOT IN (SELECT transaction_id FROM deciding)
    UNION ALL
    SELECT transaction_id, member_id, book_id, new_row.* FROM deciding WHERE op <> 'delete'
), hits AS (
    FROM books WHERE EXISTS (
        FROM enquiries
        WHERE kind = 'search' AND lower(enquiries.author) = lower(books.author)
            AND contains(lower(title), lower(title_fragment)))
)
SELECT 'loans_by_book' AS layout, book_id::VARCHAR AS key_value, transaction_id AS row_id,
    due_date, return_date, fine_amount, status
FROM merged WHERE book_id IN (SELECT book_id FROM hits)
UNION ALL
SELECT 'loans_by_member', member_id::VARCHAR, transaction_id,
    due_date, return_date, fine_amount, status
FROM merged WHERE member_id IN (SELECT member_id FROM enquiries WHERE kind = 'history')
UNION ALL
SELECT 'books_by_author', lower(author), book_id, NULL, NULL, NULL, NULL FROM hits
UNION ALL
SELECT 'books_by_title', lower(title), book_id, NULL, NULL, NULL, NULL
FROM books WHERE lower(title) IN (SELECT lower(title) FROM hits)
