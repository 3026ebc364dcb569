WITH RECURSIVE feed AS (
    SELECT seq, transaction_id, book_id,
        lag(new_status, 1, status) OVER (PARTITION BY transaction_id ORDER BY seq) AS old_status,
        new_status
    FROM loan_updates JOIN loans USING (transaction_id)
), events AS (
    SELECT seq, 'return' AS kind, NULL::BIGINT AS member_id, book_id
    FROM feed
    WHERE old_status <> 'Returned' AND new_status = 'Returned'
    UNION
    SELECT seq, kind, member_id, book_id FROM circulation WHERE kind = 'issue'
), calls AS MATERIALIZED (
    SELECT kind, book_id,
        row_number() OVER (PARTITION BY book_id ORDER BY seq, kind = 'issue') AS turn,
        member_id IS NULL OR member_id IN (SELECT member_id FROM members) AS eligible
    FROM events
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
SELECT book_id,
    count(*) FILTER (stock < found) AS issued,
    count(*) FILTER (kind = 'issue' AND stock IS NOT DISTINCT FROM found) AS refused,
    count(*) FILTER (kind = 'return') AS restocked,
    last(stock ORDER BY turn) AS available_copies
FROM walk LEFT JOIN calls USING (book_id, turn)
GROUP BY book_id
