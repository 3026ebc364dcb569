SELECT membership_type, category, count(*) AS loan_count,
    quantile_disc(return_date - issue_date, 0.5)::INT AS p50_days,
    quantile_disc(return_date - issue_date, 0.9)::INT AS p90_days,
    quantile_disc(return_date - issue_date, 0.99)::INT AS p99_days
FROM loans JOIN members USING (member_id) JOIN books USING (book_id)
WHERE return_date >= issue_date
GROUP BY membership_type, category
