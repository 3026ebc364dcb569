WITH changes AS (
    SELECT DISTINCT * FROM loan_changes
), entries (return_date, amount, sign) AS (
    SELECT return_date, fine_amount, 1 FROM loans
    UNION ALL SELECT new_row.return_date, new_row.fine_amount, 1 FROM changes
    UNION ALL SELECT old_row.return_date, old_row.fine_amount, -1 FROM changes
), months AS (
    SELECT strftime(return_date, '%Y-%m') AS month,
        sum(sign * amount)::DECIMAL(22,2) AS monthly_fine
    FROM entries
    WHERE amount > 0
    GROUP BY ALL
)
SELECT *, (sum(monthly_fine) OVER (ORDER BY month NULLS FIRST))::DECIMAL(22,2) AS running_total
FROM months
WHERE monthly_fine <> 0
