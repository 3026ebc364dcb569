WITH deciding AS (
    FROM loan_changes
    WHERE op = 'delete' OR (op IN ('insert', 'update') AND new_row IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY seq DESC) = 1
), merged AS (
    SELECT * FROM loans WHERE transaction_id NOT IN (SELECT transaction_id FROM deciding)
    UNION ALL
    SELECT transaction_id, member_id, book_id, new_row.* FROM deciding WHERE op <> 'delete'
)
SELECT member_id, count(*) AS overdue_loans,
    (5 * sum(DATE '2025-07-01' - due_date))::DECIMAL(22,2) AS accrued_fine
FROM merged
WHERE member_id IS NOT NULL AND return_date IS NULL AND due_date < DATE '2025-07-01'
GROUP BY member_id
