SELECT * REPLACE (
    (CASE WHEN return_date > due_date THEN 5 * (return_date - due_date) ELSE fine_amount END)
        ::DECIMAL(12,2) AS fine_amount
)
FROM loans
