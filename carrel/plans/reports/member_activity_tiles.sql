WITH activity AS (
    SELECT *, (SELECT count(*) FROM loans l WHERE l.member_id = m.member_id) AS borrow_count
    FROM members m
)
SELECT member_id, membership_type, borrow_count,
    (ntile(4) OVER (PARTITION BY membership_type ORDER BY borrow_count DESC, member_id))::INT
        AS tile
FROM activity
