SELECT transaction_id,
    count(*) FILTER (live) AS live_rows,
    count(*) FILTER (NOT live) AS archive_rows,
    count(DISTINCT (member_id, book_id, issue_date, due_date, return_date, fine_amount, status))
        AS versions,
    CASE WHEN versions > 1 THEN 'reused_id' WHEN live_rows > 0 THEN 'not_purged'
        ELSE 'archived_twice' END AS finding
FROM (SELECT *, true AS live FROM loans UNION ALL SELECT *, false FROM loan_archive)
GROUP BY transaction_id
HAVING count(*) > 1
