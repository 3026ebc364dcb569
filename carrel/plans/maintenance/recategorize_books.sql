SELECT * REPLACE (
    CASE
        WHEN publication_year < DATE '2000-01-01' THEN 'Classic'
        WHEN publication_year < DATE '2011-01-01' THEN 'Standard'
        ELSE 'Modern'
    END AS category
)
FROM books
