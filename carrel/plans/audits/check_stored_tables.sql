WITH keys (table_name, column_name, id) AS (
    SELECT 'books', 'book_id', book_id FROM books
    UNION ALL SELECT 'members', 'member_id', member_id FROM members
    UNION ALL SELECT 'loans', 'transaction_id', transaction_id FROM loans
), texts (table_name, column_name, value) AS (
    SELECT 'books', name, value
    FROM books UNPIVOT (value FOR name IN (title, author, publisher, isbn, category))
    UNION ALL
    SELECT 'members', name, value
    FROM members
    UNPIVOT (value FOR name IN (first_name, last_name, email, phone, address, membership_type))
    UNION ALL
    SELECT 'loans', 'status', status FROM loans
), findings (table_name, column_name, rule) AS (
    SELECT table_name, column_name, if(id IS NULL, 'null_key', 'repeated_key')
    FROM keys
    QUALIFY id IS NULL OR count(*) OVER (PARTITION BY table_name, id) > 1
    UNION ALL
    SELECT table_name, column_name, 'repeated_value'
    FROM texts
    WHERE column_name IN ('isbn', 'email')
    QUALIFY count(*) OVER (PARTITION BY column_name, lower(value)) > 1
    UNION ALL
    SELECT table_name, column_name, 'too_long'
    FROM texts
    WHERE len(value) > CASE
        WHEN column_name = 'address' THEN 50
        WHEN column_name IN ('membership_type', 'status') THEN 10
        ELSE 25
    END
    UNION ALL
    SELECT 'books', 'title', 'missing_value' FROM books WHERE title IS NULL
    UNION ALL
    SELECT 'books', 'publication_year', 'missing_value' FROM books WHERE publication_year IS NULL
    UNION ALL
    SELECT 'loans', 'fine_amount', 'out_of_range' FROM loans WHERE abs(fine_amount) > 9999.99
    UNION ALL
    SELECT 'loans', 'member_id', 'unknown_id'
    FROM loans ANTI JOIN members USING (member_id)
    WHERE member_id IS NOT NULL
    UNION ALL
    SELECT 'loans', 'book_id', 'unknown_id'
    FROM loans ANTI JOIN books USING (book_id)
    WHERE book_id IS NOT NULL
)
SELECT table_name, column_name, rule, count(*) AS row_count FROM findings GROUP BY ALL
