WITH popular AS (
    SELECT book_id
    FROM loans
    GROUP BY book_id
    QUALIFY count(*) * count(*) OVER () > sum(count(*)) OVER ()
)
SELECT book_id, title FROM books JOIN popular USING (book_id)
