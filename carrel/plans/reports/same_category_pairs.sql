WITH readers AS (
    SELECT member_id, first_name, category, count(*) AS loan_count
    FROM loans JOIN members USING (member_id) JOIN books USING (book_id)
    WHERE category IS NOT NULL
    GROUP BY ALL
)
SELECT asker.member_id AS member1_id, asker.first_name AS member1_name,
    peer.member_id AS member2_id, peer.first_name AS member2_name, category
FROM readers asker JOIN readers peer USING (category)
WHERE asker.member_id <> peer.member_id
    AND asker.member_id IN (SELECT member_id FROM enquiries WHERE kind = 'peers')
