WITH keyed_books AS (
    FROM book_imports
    WHERE book_id IS NOT NULL AND title IS NOT NULL
        AND strftime(try_cast(publication_year AS DATE), '%Y-%m-%d') = publication_year
        AND (price IS NULL OR regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')
            AND try_cast(price AS DECIMAL(6,2)) IS NOT NULL)
        AND greatest(len(title), len(author), len(publisher), len(isbn), len(category)) <= 25
    QUALIFY row_no = min(row_no) OVER (PARTITION BY book_id)
), new_books AS (
    FROM keyed_books
    QUALIFY isbn IS NULL OR row_no = min(row_no) OVER (PARTITION BY lower(isbn))
), keyed_members AS (
    FROM member_imports
    WHERE member_id IS NOT NULL
        AND strftime(try_cast(membership_date AS DATE), '%Y-%m-%d')
            IS NOT DISTINCT FROM membership_date
        AND greatest(len(first_name), len(last_name), len(email), len(phone), 0) <= 25
        AND coalesce(len(address), 0) <= 50 AND coalesce(len(membership_type), 0) <= 10
    QUALIFY row_no = min(row_no) OVER (PARTITION BY member_id)
), new_members AS (
    FROM keyed_members
    QUALIFY email IS NULL OR row_no = min(row_no) OVER (PARTITION BY lower(email))
), new_loans AS (
    FROM loan_imports
    WHERE transaction_id IS NOT NULL
        AND strftime(try_cast(issue_date AS DATE), '%Y-%m-%d')
            IS NOT DISTINCT FROM issue_date
        AND strftime(try_cast(due_date AS DATE), '%Y-%m-%d')
            IS NOT DISTINCT FROM due_date
        AND strftime(try_cast(return_date AS DATE), '%Y-%m-%d')
            IS NOT DISTINCT FROM return_date
        AND (fine_amount IS NULL OR regexp_full_match(fine_amount, '-?[0-9]+(\.[0-9]+)?')
            AND try_cast(fine_amount AS DECIMAL(6,2)) IS NOT NULL)
        AND coalesce(len(status), 0) <= 10
        AND (member_id IS NULL OR member_id IN (SELECT member_id FROM new_members))
        AND (book_id IS NULL OR book_id IN (SELECT book_id FROM new_books))
    QUALIFY row_no = min(row_no) OVER (PARTITION BY transaction_id)
)
SELECT 'books' AS table_name, count(*) AS stored_rows,
    (SELECT count(*) FROM book_imports) - count(*) AS rejected_rows,
    sum(try_cast(price AS DECIMAL(6,2)))::DECIMAL(22,2) AS amount_total
FROM new_books
UNION ALL
SELECT 'members', count(*), (SELECT count(*) FROM member_imports) - count(*), NULL FROM new_members
UNION ALL
SELECT 'loans', count(*), (SELECT count(*) FROM loan_imports) - count(*),
    sum(try_cast(fine_amount AS DECIMAL(6,2)))::DECIMAL(22,2)
FROM new_loans
UNION ALL
SELECT 'loan_archive', 0, 0, NULL
