SELECT row_no, transaction_id AS old_transaction_id,
    (SELECT coalesce(max(transaction_id), 0) FROM loans) + row_number() OVER (ORDER BY row_no)
        AS transaction_id
FROM loan_imports
