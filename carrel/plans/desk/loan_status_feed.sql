SELECT seq, transaction_id, book_id,
    lag(new_status, 1, status) OVER (PARTITION BY transaction_id ORDER BY seq) AS old_status,
    new_status
FROM loan_updates JOIN loans USING (transaction_id)
