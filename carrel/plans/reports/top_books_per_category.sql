WITH monthly AS (
    SELECT strftime(issue_date, '%Y-%m') AS month, category, book_id, title,
        count(*) AS borrow_count
    FROM loans JOIN books USING (book_id)
    WHERE issue_date IS NOT NULL
    GROUP BY ALL
)
SELECT month, category,
    (row_number() OVER chart)::INT AS position, book_id, title, borrow_count
FROM monthly
WINDOW chart AS (PARTITION BY month, category ORDER BY borrow_count DESC, book_id)
QUALIFY position <= 5
