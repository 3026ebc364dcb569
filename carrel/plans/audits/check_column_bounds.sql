WITH cells AS (
    SELECT 'book_imports' AS table_name, row_no, column_name, value
    FROM book_imports
    UNPIVOT (value FOR column_name IN (title, author, publisher, isbn, category, price))
    UNION ALL
    SELECT 'member_imports', row_no, column_name, value
    FROM member_imports
    UNPIVOT (
        value FOR column_name IN (first_name, last_name, email, phone, address, membership_type)
    )
    UNION ALL
    SELECT 'loan_imports', row_no, column_name, value
    FROM loan_imports
    UNPIVOT (value FOR column_name IN (fine_amount, status))
)
SELECT table_name, row_no, column_name,
    if(column_name IN ('price', 'fine_amount'), 'out_of_range', 'too_long') AS rule,
    value, len(value)::INT AS value_length
FROM cells
WHERE CASE
    WHEN column_name IN ('price', 'fine_amount')
        THEN regexp_full_match(value, '-?0*([1-9][0-9]{4,}(\.[0-9]+)?|9999\.99[5-9][0-9]*)')
    WHEN column_name IN ('membership_type', 'status') THEN len(value) > 10
    WHEN column_name = 'address' THEN len(value) > 50
    ELSE len(value) > 25
END
