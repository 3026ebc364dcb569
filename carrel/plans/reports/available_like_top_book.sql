WITH winner AS (
    SELECT category
    FROM loans JOIN books USING (book_id)
    GROUP BY book_id, category
    ORDER BY count(*) DESC, book_id
    LIMIT 1
)
SELECT book_id, title, category FROM books JOIN winner USING (category) WHERE available_copies > 0
