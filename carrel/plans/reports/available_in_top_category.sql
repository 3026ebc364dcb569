WITH winner AS (
    SELECT category, count(*) AS lent
    FROM loans JOIN books USING (book_id)
    GROUP BY ALL
    ORDER BY lent DESC, category NULLS FIRST
    LIMIT 1
)
SELECT book_id, title, category FROM books JOIN winner USING (category) WHERE available_copies > 0
