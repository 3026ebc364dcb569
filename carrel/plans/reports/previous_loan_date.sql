SELECT member_id, transaction_id, issue_date,
    lag(issue_date) OVER history AS previous_transaction_date
FROM loans
WINDOW history AS (PARTITION BY member_id ORDER BY issue_date NULLS FIRST, transaction_id)
ORDER BY member_id NULLS FIRST, issue_date NULLS FIRST, transaction_id
