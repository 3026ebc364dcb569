WITH RECURSIVE calls AS MATERIALIZED (
    SELECT seq, kind, member_id, book_id,
        row_number() OVER (PARTITION BY book_id ORDER BY seq) AS turn,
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
), events AS MATERIALIZED (
    SELECT *, row_number() OVER queue AS turn, count(*) FILTER (opens) OVER queue AS opened
    FROM (
        SELECT member_id, book_id, seq, kind = 'issue' AS opens
        FROM calls JOIN walk USING (book_id, turn)
        WHERE stock <> found
        UNION ALL BY NAME
        SELECT member_id, book_id, issue_date, transaction_id, true AS opens
        FROM loans
        WHERE return_date IS NULL)
    WINDOW queue AS (
        PARTITION BY member_id, book_id
        ORDER BY seq NULLS FIRST, issue_date NULLS FIRST, transaction_id)
), closings AS (
    -- How many loans of each member and book are closed after each event, one event at a time.
    SELECT member_id, book_id, 0::BIGINT AS turn, 0 AS closed, NULL::BIGINT AS return_seq
    FROM events
    WHERE turn = 1
    UNION ALL
    SELECT member_id, book_id, events.turn, closed + (NOT opens AND closed < opened)::INT,
        CASE WHEN NOT opens AND closed < opened THEN seq END
    FROM closings JOIN events USING (member_id, book_id)
    WHERE events.turn = closings.turn + 1
), matches AS (
    SELECT member_id, book_id, closed AS opened, return_seq
    FROM closings
    WHERE return_seq IS NOT NULL
)
SELECT member_id, book_id, transaction_id, seq AS issue_seq, return_seq,
    CASE WHEN return_seq IS NULL THEN 'open' ELSE 'closed' END AS outcome
FROM events LEFT JOIN matches USING (member_id, book_id, opened)
WHERE opens
UNION ALL
SELECT member_id, book_id, NULL, NULL, seq, 'unmatched_return'
FROM events
WHERE NOT opens AND seq NOT IN (SELECT return_seq FROM matches)
