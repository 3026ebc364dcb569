WITH held (table_name, row_no, column_name, value) AS (
    SELECT 'book_imports', row_no, 'isbn', isbn FROM book_imports
    UNION ALL SELECT 'member_imports', row_no, 'email', email FROM member_imports
)
SELECT *, count(value) OVER (PARTITION BY table_name, lower(value)) AS holders
FROM held
QUALIFY holders > 1
