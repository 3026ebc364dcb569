WITH priced AS (
    SELECT *, 5 * greatest(coalesce(return_date, DATE '2025-07-01') - due_date, 0) AS by_rule
    FROM loans LEFT JOIN members USING (member_id)
)
SELECT membership_type, return_date IS NOT NULL AS returned,
    CASE sign(fine_amount - by_rule)
        WHEN -1 THEN 'under' WHEN 0 THEN 'equal' WHEN 1 THEN 'over' ELSE 'missing'
    END AS verdict,
    count(*) AS loan_count,
    coalesce(sum(fine_amount), 0)::DECIMAL(22,2) AS stored_total,
    sum(by_rule)::DECIMAL(22,2) AS rule_total
FROM priced
GROUP BY ALL
