SELECT member_id, email, count(*) AS overdue_loans,
    (5 * sum(DATE '2025-07-01' - due_date))::DECIMAL(22,2) AS accrued_fine,
    sum(coalesce(price, 0))::DECIMAL(22,2) AS replacement_value,
    min(due_date) AS oldest_due_date,
    first(title ORDER BY due_date, transaction_id) AS oldest_title
FROM loans JOIN members USING (member_id) LEFT JOIN books USING (book_id)
WHERE return_date IS NULL AND due_date < DATE '2025-07-01'
GROUP BY member_id, email
