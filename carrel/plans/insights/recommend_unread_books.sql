WITH favourites AS (
    SELECT member_id, category
    FROM loans JOIN members USING (member_id) JOIN books USING (book_id)
    WHERE category IS NOT NULL
    GROUP BY member_id, category
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY count(*) DESC, category) = 1
), offers AS (
    SELECT book_id, category, count(transaction_id) AS borrow_count
    FROM books LEFT JOIN loans USING (book_id)
    WHERE available_copies > 0
    GROUP BY ALL
)
SELECT member_id,
    (row_number() OVER (PARTITION BY member_id ORDER BY borrow_count DESC, book_id))::INT
        AS position,
    category, book_id, borrow_count
FROM favourites JOIN offers USING (category) ANTI JOIN loans USING (member_id, book_id)
QUALIFY position <= 3
