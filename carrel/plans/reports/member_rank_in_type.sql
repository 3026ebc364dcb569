WITH activity AS (
    SELECT *, (SELECT count(*) FROM loans l WHERE l.member_id = m.member_id) AS borrow_count
    FROM members m
)
SELECT member_id, first_name, last_name, membership_type, borrow_count,
    1 + (
        SELECT count(*)
        FROM activity busier
        WHERE busier.membership_type IS NOT DISTINCT FROM own.membership_type
            AND busier.borrow_count > own.borrow_count
    ) AS rank_within_type
FROM activity own
