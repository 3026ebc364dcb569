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
)
SELECT seq, member_id, accepted FROM queue JOIN desk USING (turn)
