WITH RECURSIVE reading AS MATERIALIZED (
    SELECT DISTINCT member_id, book_id FROM loans SEMI JOIN members USING (member_id)
), reached (member_id, hops, leader_id) USING KEY (member_id) AS (
    SELECT member_id, 0, member_id
    FROM members
    WHERE member_id IN (SELECT member_id FROM enquiries WHERE kind = 'peers')
    UNION ALL
    SELECT theirs.member_id, min(hops) + 1, min(leader_id)
    FROM reached JOIN reading own USING (member_id) JOIN reading theirs USING (book_id)
    WHERE theirs.member_id NOT IN (SELECT member_id FROM recurring.reached)
    GROUP BY theirs.member_id
)
SELECT member_id, hops, leader_id FROM members LEFT JOIN reached USING (member_id)
