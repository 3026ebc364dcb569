WITH totals AS (
    SELECT member_id, first_name, last_name, membership_type,
        sum(fine_amount)::DECIMAL(22,2) AS total_fine
    FROM members JOIN loans USING (member_id)
    GROUP BY ALL
)
SELECT member_id, first_name, last_name, total_fine
FROM totals
WHERE membership_type IS NOT NULL
WINDOW same_type AS (PARTITION BY membership_type)
QUALIFY total_fine * count(total_fine) OVER same_type > sum(total_fine) OVER same_type
