SELECT transaction_id, book_id, due_date, fine_amount, status FROM loans
