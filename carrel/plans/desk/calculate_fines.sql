SELECT transaction_id,
    (5 * greatest(coalesce(return_date, DATE '2025-07-01') - due_date, 0))::DECIMAL(12,2) AS fine
FROM loans
