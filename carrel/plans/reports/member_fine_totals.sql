SELECT member_id, first_name, last_name, membership_type,
    sum(fine_amount)::DECIMAL(22,2) AS total_fine
FROM members JOIN loans USING (member_id)
GROUP BY ALL
