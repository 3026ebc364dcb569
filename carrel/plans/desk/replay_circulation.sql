WITH RECURSIVE calls AS MATERIALIZED (
    SELECT seq, kind, book_id, row_number() OVER (PARTITION BY book_id ORDER BY seq) AS turn,
        member_id IS NULL OR member_id IN (SELECT member_id FROM members) AS eligible
    FROM (SELECT DISTINCT * FROM circulation WHERE kind IN ('issue', 'return'))
), walk AS (
    -- Each book's stock after each of its calls, one call at a time.
    SELECT book_id, 0::BIGINT AS turn, NULL::INT AS found, available_copies AS stock FROM books
    UNION ALL
    SELECT book_id, calls.turn, stock,
        CASE WHEN kind = 'return' THEN stock + 1
             WHEN stock > 0 AND eligible THEN stock - 1
             ELSE stock END
    FROM walk JOIN calls USING (book_id)
    WHERE calls.turn = walk.turn + 1
)
SELECT seq, book_id, kind,
    CASE
        WHEN walk.book_id IS NULL THEN 'unknown_book'
        WHEN stock IS NULL THEN 'null_stock'
        WHEN kind = 'return' THEN 'restocked'
        WHEN found <= 0 THEN 'unavailable'
        WHEN NOT eligible THEN 'unknown_member'
        ELSE 'issued'
    END AS outcome,
    stock AS available_after
FROM calls LEFT JOIN walk USING (book_id, turn)
