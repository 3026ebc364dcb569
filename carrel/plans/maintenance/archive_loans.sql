SELECT
    CASE WHEN status = 'Returned' AND return_date < DATE '2023-07-01'
        THEN 'loan_archive' ELSE 'loans' END AS location,
    *
FROM loans
UNION ALL
SELECT 'loan_archive', * FROM loan_archive
