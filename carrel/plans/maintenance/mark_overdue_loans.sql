SELECT * REPLACE (
    CASE WHEN status = 'Pending' AND return_date IS NULL AND due_date < DATE '2025-07-01'
        THEN 'Overdue' ELSE status END AS status
)
FROM loans
