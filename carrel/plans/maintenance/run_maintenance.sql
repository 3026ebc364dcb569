WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY seq) AS turn,
        ['i' || member_id, 'e' || lower(email), 'p' || lower(phone)] AS wanted,
        member_id IS NULL
            OR EXISTS (FROM members m WHERE m.member_id = a.member_id)
            OR EXISTS (FROM members m WHERE lower(m.email) = lower(a.email))
            OR EXISTS (FROM members m WHERE lower(m.phone) = lower(a.phone)) AS barred
    FROM member_applications a
), desk AS (
    -- One application after another, carrying what the accepted ones have taken.
    SELECT 0::BIGINT AS turn, false AS accepted, []::VARCHAR[] AS taken
    UNION ALL
    SELECT queue.turn, NOT (barred OR list_has_any(taken, wanted)),
        CASE WHEN barred OR list_has_any(taken, wanted) THEN taken ELSE taken || wanted END
    FROM desk JOIN queue ON queue.turn = desk.turn + 1
), repriced AS (
    SELECT fine_amount AS old_fine,
        CASE WHEN return_date > due_date THEN 5 * (return_date - due_date) ELSE fine_amount END
            AS fine,
        (status = 'Returned' AND return_date < DATE '2023-07-01') IS TRUE AS moves
    FROM loans
), refiled AS (
    SELECT category,
        CASE
            WHEN publication_year < DATE '2000-01-01' THEN 'Classic'
            WHEN publication_year < DATE '2011-01-01' THEN 'Standard'
            ELSE 'Modern'
        END AS era
    FROM books
)
SELECT 'books' AS table_name, count(*) AS rows_before, count(*) AS rows_after,
    count(*) FILTER (category IS DISTINCT FROM era) AS rows_updated,
    NULL::DECIMAL(22,2) AS fine_total
FROM refiled
UNION ALL
SELECT 'members', count(*), count(*) + (SELECT count(*) FROM desk WHERE accepted), 0, NULL
FROM members
UNION ALL
SELECT 'loans', count(*), count(*) FILTER (NOT moves),
    count(*) FILTER (fine IS DISTINCT FROM old_fine), (sum(fine) FILTER (NOT moves))::DECIMAL(22,2)
FROM repriced
UNION ALL
SELECT 'loan_archive', (SELECT count(*) FROM loan_archive), count(*), 0,
    sum(fine_amount)::DECIMAL(22,2)
FROM (SELECT fine_amount FROM loan_archive UNION ALL SELECT fine FROM repriced WHERE moves)
