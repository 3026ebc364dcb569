WITH months AS (
    SELECT strftime(return_date, '%Y-%m') AS month, sum(fine_amount)::DECIMAL(22,2) AS monthly_fine
    FROM loans
    WHERE fine_amount > 0
    GROUP BY ALL
)
SELECT *, (sum(monthly_fine) OVER (ORDER BY month NULLS FIRST))::DECIMAL(22,2) AS running_total
FROM months
ORDER BY month NULLS FIRST
