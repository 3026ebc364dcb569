WITH deciding AS (
    FROM loan_changes
    WHERE op = 'delete' OR (op IN ('insert', 'update') AND new_row IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
)
SELECT * FROM loans WHERE transaction_id NOT IN (SELECT transaction_id FROM deciding)
UNION ALL
SELECT transaction_id, member_id, book_id, new_row.* FROM deciding WHERE op <> 'delete'
