WITH reading AS MATERIALIZED (
    SELECT DISTINCT member_id, book_id
    FROM loans
    WHERE member_id IS NOT NULL AND book_id IS NOT NULL
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY member_id) AS size FROM reading QUALIFY size >= 5
)
SELECT a.member_id AS member1_id, b.member_id AS member2_id, count(*) AS shared_books,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a JOIN sized b ON a.book_id = b.book_id AND a.member_id < b.member_id
GROUP BY a.member_id, b.member_id, a.size, b.size
HAVING 5 * count(*) >= 3 * (a.size + b.size - count(*))
