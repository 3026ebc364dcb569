WITH requests AS (
    SELECT DISTINCT seq, member_id, book_id,
        member_id IS NULL OR member_id IN (SELECT member_id FROM members) AS eligible
    FROM circulation
    WHERE kind = 'issue'
), decided AS (
    SELECT seq, member_id, book_id,
        CASE
            WHEN books.book_id IS NULL THEN 'unknown_book'
            WHEN available_copies IS NULL THEN 'null_stock'
            WHEN count(*) FILTER (eligible) OVER earlier >= available_copies THEN 'unavailable'
            WHEN NOT eligible THEN 'unknown_member'
            ELSE 'issued'
        END AS outcome
    FROM requests LEFT JOIN books USING (book_id)
    WINDOW earlier AS (
        PARTITION BY book_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), numbered AS (
    SELECT *,
        CASE WHEN outcome = 'issued' THEN
            (SELECT coalesce(max(transaction_id), 0) FROM loans)
                + row_number() OVER (PARTITION BY outcome ORDER BY seq)
        END AS transaction_id
    FROM decided
)
-- The desk's replies, word for word.
SELECT *,
    CASE outcome
        WHEN 'null_stock' THEN 'Error: Book does not exist.'
        WHEN 'unknown_member' THEN 'Error: Could not issue book.'
        WHEN 'issued' THEN 'Book issued successfully. Transaction ID: ' || transaction_id
        ELSE 'Error: Book not available for issuing.'
    END AS message
FROM numbered
