WITH out_on_issue_days AS (
    SELECT days.book_id, day, count(*) AS copies
    FROM (SELECT DISTINCT book_id, issue_date AS day FROM loans) days
    JOIN loans ON loans.book_id = days.book_id
        AND issue_date <= day AND day < coalesce(return_date, DATE 'infinity')
    GROUP BY ALL
)
SELECT book_id, total_copies, coalesce(max(copies), 0) AS peak_out,
    first(day ORDER BY copies DESC, day) AS first_peak_date
FROM books LEFT JOIN out_on_issue_days USING (book_id)
GROUP BY book_id, total_copies
