SELECT 'member' AS ledger, member_id AS owner_id, last_name AS owner_name,
    membership_type AS owner_group, transaction_id, book_id AS other_id,
    issue_date, due_date, return_date, fine_amount, status
FROM members LEFT JOIN loans USING (member_id)
UNION ALL
SELECT 'book', book_id, title, category, transaction_id, member_id,
    issue_date, due_date, return_date, fine_amount, status
FROM books LEFT JOIN loans USING (book_id)
