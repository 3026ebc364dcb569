WITH keys (table_name, column_name, key_value, row_no) AS (
    SELECT 'book_imports', 'book_id', book_id, row_no FROM book_imports
    UNION ALL SELECT 'member_imports', 'member_id', member_id, row_no FROM member_imports
    UNION ALL SELECT 'loan_imports', 'transaction_id', transaction_id, row_no FROM loan_imports
)
SELECT table_name, if(key_value IS NULL, 'null_key', 'repeated_key') AS rule,
    column_name, key_value, count(*) AS row_count, min(row_no) AS first_row_no
FROM keys
GROUP BY table_name, column_name, key_value
HAVING key_value IS NULL OR count(*) > 1
