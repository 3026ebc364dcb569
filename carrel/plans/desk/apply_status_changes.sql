WITH feed AS (
    SELECT seq, transaction_id, book_id,
        lag(new_status, 1, status) OVER (PARTITION BY transaction_id ORDER BY seq) AS old_status,
        new_status
    FROM loan_updates JOIN loans USING (transaction_id)
)
SELECT book_id,
    count(*) FILTER (old_status <> 'Returned' AND new_status = 'Returned') AS restocked,
    (books.available_copies + restocked)::INT AS available_copies
FROM books LEFT JOIN feed USING (book_id)
GROUP BY book_id, books.available_copies
