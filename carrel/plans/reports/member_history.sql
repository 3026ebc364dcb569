SELECT loans.*, title
FROM loans LEFT JOIN books USING (book_id)
WHERE member_id IN (SELECT member_id FROM enquiries WHERE kind = 'history')
ORDER BY member_id, issue_date NULLS FIRST, transaction_id
