WITH events AS (
    SELECT transaction_id, NULL::BIGINT AS seq,
        struct_pack(member_id, book_id, issue_date, due_date, return_date, fine_amount, status)
            AS state
    FROM loans
    UNION
    SELECT transaction_id, seq,
        CASE WHEN op <> 'delete' THEN
            struct_pack(member_id, book_id, issue_date, due_date, return_date, fine_amount, status)
        END
    FROM (SELECT *, new_row.* FROM loan_changes)
    WHERE op = 'delete' OR (op IN ('insert', 'update') AND new_row IS NOT NULL)
), turns AS (
    FROM events
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY transaction_id ORDER BY seq NULLS FIRST)
), bounded AS (
    SELECT *, lead(seq) OVER (PARTITION BY transaction_id ORDER BY seq NULLS FIRST) AS to_seq
    FROM turns
)
SELECT transaction_id,
    row_number() OVER (PARTITION BY transaction_id ORDER BY seq NULLS FIRST)::INT AS version,
    seq AS from_seq, to_seq, state.*
FROM bounded WHERE state IS NOT NULL
