WITH reading AS MATERIALIZED (
    SELECT DISTINCT member_id, book_id
    FROM loans
    WHERE member_id IS NOT NULL AND book_id IS NOT NULL
)
SELECT own.book_id,
    (row_number() OVER (PARTITION BY own.book_id ORDER BY count(*) DESC, other.book_id))::INT
        AS position,
    other.book_id AS other_book_id, count(*) AS shared_borrowers
FROM reading own JOIN reading other USING (member_id)
WHERE own.book_id <> other.book_id
GROUP BY own.book_id, other.book_id
QUALIFY position <= 5
