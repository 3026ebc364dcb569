WITH days AS (
    SELECT day::DATE AS day
    FROM generate_series(DATE '2018-01-01', DATE '2025-07-01', INTERVAL 1 DAY) AS calendar (day)
)
SELECT day, category, count(*) AS loans_out, count(*) FILTER (due_date < day) AS loans_overdue
FROM loans
LEFT JOIN books USING (book_id)
JOIN days ON issue_date <= day AND day < coalesce(return_date, DATE 'infinity')
GROUP BY ALL
