WITH named (table_name, member_id, book_id) AS (
    SELECT 'loans', member_id, book_id FROM loans
    UNION ALL SELECT 'loan_archive', member_id, book_id FROM loan_archive
    UNION ALL SELECT 'loan_imports', member_id, book_id FROM loan_imports
)
SELECT table_name, 'member_id' AS column_name, member_id AS missing_id, count(*) AS row_count
FROM named ANTI JOIN members USING (member_id)
WHERE member_id IS NOT NULL
GROUP BY ALL
UNION ALL
SELECT table_name, 'book_id', book_id, count(*)
FROM named ANTI JOIN books USING (book_id)
WHERE book_id IS NOT NULL
GROUP BY ALL
