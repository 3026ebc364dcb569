WITH checked AS (
    SELECT *,
        CASE
            WHEN transaction_id IS NULL THEN 'missing_value'
            WHEN strftime(try_cast(issue_date AS DATE), '%Y-%m-%d') IS DISTINCT FROM issue_date
                OR strftime(try_cast(due_date AS DATE), '%Y-%m-%d') IS DISTINCT FROM due_date
                OR strftime(try_cast(return_date AS DATE), '%Y-%m-%d') IS DISTINCT FROM return_date
                THEN 'bad_date'
            WHEN NOT regexp_full_match(fine_amount, '-?[0-9]+(\.[0-9]+)?')
                OR (fine_amount IS NOT NULL AND try_cast(fine_amount AS DECIMAL(6,2)) IS NULL)
                THEN 'bad_amount'
            WHEN len(status) > 10 THEN 'too_long'
            WHEN member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
                THEN 'unknown_member'
            WHEN book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books)
                THEN 'unknown_book'
        END AS fault
    FROM loan_imports
), judged AS (
    SELECT * REPLACE (
        CASE
            WHEN fault IS NOT NULL OR transaction_id IS NULL THEN fault
            WHEN transaction_id IN (SELECT transaction_id FROM loans)
                OR row_no > min(row_no) OVER (PARTITION BY transaction_id, fault)
                THEN 'duplicate_key'
        END AS fault
    )
    FROM checked
)
SELECT row_no, transaction_id, coalesce(fault, 'loaded') AS outcome,
    CASE WHEN fault IS NULL THEN try_cast(issue_date AS DATE) END AS issue_date,
    CASE WHEN fault IS NULL THEN try_cast(due_date AS DATE) END AS due_date,
    CASE WHEN fault IS NULL THEN try_cast(return_date AS DATE) END AS return_date,
    CASE WHEN fault IS NULL THEN try_cast(fine_amount AS DECIMAL(12,2)) END AS fine_amount
FROM judged
