WITH placed AS (
    SELECT member_id, count(*) AS txn_count
    FROM loans
    GROUP BY member_id
    QUALIFY dense_rank() OVER (ORDER BY count(*) DESC) = 1
)
SELECT member_id, first_name, last_name, txn_count FROM members JOIN placed USING (member_id)
