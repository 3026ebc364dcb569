WITH RECURSIVE checked AS (
    SELECT *,
        CASE
            WHEN transaction_id IS NULL THEN 'missing_value'
            WHEN strftime(try_cast(issue_date AS DATE), '%Y-%m-%d') IS DISTINCT FROM issue_date
                OR strftime(try_cast(due_date AS DATE), '%Y-%m-%d') IS DISTINCT FROM due_date
                OR strftime(try_cast(return_date AS DATE), '%Y-%m-%d') IS DISTINCT FROM return_date
                THEN 'bad_date'
            WHEN NOT regexp_full_match(fine_amount, '-?[0-9]+(\.[0-9]+)?')
                OR (fine_amount IS NOT NULL AND try_cast(fine_amount AS DECIMAL(6,2)) IS NULL)
                THEN 'bad_amount'
            WHEN len(status) > 10 THEN 'too_long'
            WHEN member_id IS NOT NULL AND member_id NOT IN (SELECT member_id FROM members)
                THEN 'unknown_member'
            WHEN book_id IS NOT NULL AND book_id NOT IN (SELECT book_id FROM books)
                THEN 'unknown_book'
        END AS fault
    FROM loan_imports
), batches AS MATERIALIZED (
    SELECT batch_id, row_number() OVER (ORDER BY batch_id) AS turn,
        count(*) AS row_count, list(transaction_id) AS ids,
        CASE
            WHEN count(fault) > 0 THEN 'invalid'
            WHEN count(DISTINCT transaction_id) < count(*)
                OR bool_or(transaction_id IN (SELECT transaction_id FROM loans))
                THEN 'duplicate_key'
        END AS fault
    FROM checked
    GROUP BY batch_id
), inserts AS (
    -- One batch after another, carrying the ids stored so far.
    SELECT 0::BIGINT AS turn, false AS stored, []::BIGINT[] AS taken
    UNION ALL
    SELECT batches.turn, fault IS NULL AND NOT list_has_any(taken, ids),
        CASE WHEN fault IS NULL AND NOT list_has_any(taken, ids) THEN taken || ids ELSE taken END
    FROM inserts JOIN batches ON batches.turn = inserts.turn + 1
)
SELECT batch_id, row_count,
    CASE WHEN stored THEN 'loaded' ELSE coalesce(fault, 'duplicate_key') END AS outcome
FROM batches JOIN inserts USING (turn)
