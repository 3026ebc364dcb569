WITH sound AS (
    FROM book_imports
    WHERE book_id NOT IN (SELECT book_id FROM books) AND book_id IS NOT NULL AND title IS NOT NULL
        AND strftime(try_cast(publication_year AS DATE), '%Y-%m-%d') = publication_year
        AND (price IS NULL OR regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')
            AND try_cast(price AS DECIMAL(6,2)) IS NOT NULL)
        AND greatest(len(title), len(author), len(publisher), len(isbn), len(category)) <= 25
    QUALIFY row_no = min(row_no) OVER (PARTITION BY book_id)
), catalogue AS MATERIALIZED (
    SELECT book_id, title, author, available_copies, 0 AS added_in FROM books
    UNION ALL
    SELECT book_id, title, author, available_copies, 1
    FROM sound
    QUALIFY isbn IS NULL OR row_no = min(row_no) OVER (PARTITION BY lower(isbn))
        AND NOT EXISTS (FROM books WHERE lower(books.isbn) = lower(sound.isbn))
), grants AS MATERIALIZED (
    SELECT seq, member_id, book_id
    FROM (SELECT DISTINCT * FROM circulation WHERE kind = 'issue') JOIN catalogue USING (book_id)
    WHERE member_id IS NULL OR member_id IN (SELECT member_id FROM members)
    QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY seq) <= available_copies
), lent AS MATERIALIZED (
    SELECT *, 0 AS added_in FROM loans
    UNION ALL
    SELECT (SELECT coalesce(max(transaction_id), 0) FROM loans) + row_number() OVER (ORDER BY seq),
        member_id, book_id, DATE '2025-07-01', DATE '2025-07-15', NULL, 0, 'Pending', 2
    FROM grants
), feed AS MATERIALIZED (
    SELECT transaction_id, book_id, new_status, new_return_date,
        lag(new_status, 1, status) OVER in_order AS old_status,
        lead(seq) OVER in_order IS NULL AS is_last
    FROM loan_updates JOIN lent USING (transaction_id)
    WINDOW in_order AS (PARTITION BY transaction_id ORDER BY seq)
), steps AS (
    SELECT range::INT AS step FROM range(6)
), books_at AS (
    SELECT step, book_id, lower(title) AS title, lower(author) AS author,
        available_copies
            - if(step < 2, 0, (SELECT count(*) FROM grants WHERE book_id = catalogue.book_id))
            + if(step < 3, 0, (
                SELECT count(*) FROM feed
                WHERE book_id = catalogue.book_id
                    AND old_status <> 'Returned' AND new_status = 'Returned')) AS copies
    FROM catalogue JOIN steps ON step >= added_in
), loans_at AS (
    SELECT step, member_id, lent.book_id,
        if(step >= 3 AND is_last, new_status, status) = 'Returned' AS is_returned,
        if(step >= 3 AND is_last, new_return_date, return_date) AS returned_on,
        if(step >= 4 AND returned_on > due_date, 5 * (returned_on - due_date), fine_amount) AS fine
    FROM lent
    LEFT JOIN (FROM feed WHERE is_last) USING (transaction_id)
    JOIN steps ON step >= added_in
    WHERE (step = 5 AND is_returned AND returned_on < DATE '2023-07-01') IS NOT TRUE
), hits AS (
    FROM books_at WHERE author IN (SELECT lower(author) FROM enquiries WHERE kind = 'search')
), books_found AS (
    SELECT step, 'books_by_author' AS layout, author AS key_value, copies FROM hits
    UNION ALL
    SELECT step, 'books_by_title', title, copies FROM books_at SEMI JOIN hits USING (step, title)
), loans_found AS (
    SELECT step, 'loans_by_book' AS layout, book_id::VARCHAR AS key_value, is_returned, fine
    FROM loans_at SEMI JOIN hits USING (step, book_id)
    UNION ALL
    SELECT step, 'loans_by_member', member_id::VARCHAR, is_returned, fine
    FROM loans_at
    WHERE member_id IN (SELECT member_id FROM enquiries WHERE kind = 'history')
)
SELECT step, layout, key_value, count(*) AS row_count, sum(copies)::BIGINT AS copies_available,
    NULL::BIGINT AS returned_loans, NULL::DECIMAL(22,2) AS fine_total
FROM books_found
GROUP BY step, layout, key_value
UNION ALL
SELECT step, layout, key_value, count(*), NULL, count(*) FILTER (is_returned),
    sum(fine)::DECIMAL(22,2)
FROM loans_found
GROUP BY step, layout, key_value
