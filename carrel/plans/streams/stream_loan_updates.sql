WITH latest AS (
    FROM loan_updates QUALIFY seq = max(seq) OVER (PARTITION BY transaction_id)
)
SELECT loans.* REPLACE (
        if(seq IS NULL, return_date, new_return_date) AS return_date,
        if(seq IS NULL, status, new_status) AS status
    ),
    seq AS last_seq
FROM loans LEFT JOIN latest USING (transaction_id)
