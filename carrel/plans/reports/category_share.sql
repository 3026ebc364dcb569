WITH shares AS (
    SELECT category, count(transaction_id) AS part, (SELECT count(*) FROM loans) AS whole
    FROM books LEFT JOIN loans USING (book_id)
    GROUP BY category
)
SELECT category, part AS category_transaction_count,
    ((20000 * part + whole) // nullif(2 * whole, 0) * 0.01)::DECIMAL(5,2) AS percentage_contribution
FROM shares
ORDER BY part DESC, category NULLS FIRST
