WITH readers AS (
    SELECT member_id, first_name, category, count(*) AS loan_count
    FROM loans JOIN members USING (member_id) JOIN books USING (book_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT member_id, category, loan_count,
    count(*) OVER peers AS peer_count, first_value(member_id) OVER peers AS top_peer_id
FROM readers
WINDOW peers AS (
    PARTITION BY category ORDER BY loan_count DESC, member_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
