WITH history AS (
    SELECT *, year(issue_date)::INT AS issue_year
    FROM (FROM loans UNION FROM loan_archive)
    LEFT JOIN books USING (book_id)
    LEFT JOIN members USING (member_id)
)
SELECT (3 - bit_count(grouping(issue_year, category, membership_type)))::INT AS level,
    issue_year, category, membership_type,
    count(*) AS loan_count,
    count(DISTINCT member_id) AS borrowers,
    count(*) FILTER (return_date > due_date) AS late_returns,
    coalesce(sum(fine_amount), 0)::DECIMAL(22,2) AS fine_total
FROM history
GROUP BY ROLLUP (issue_year, category, membership_type)
HAVING count(*) > 0
