WITH checked AS (
    SELECT *,
        CASE
            WHEN member_id IS NULL THEN 'missing_value'
            WHEN strftime(try_cast(membership_date AS DATE), '%Y-%m-%d')
                IS DISTINCT FROM membership_date THEN 'bad_date'
            WHEN greatest(len(first_name), len(last_name), len(email), len(phone)) > 25
                OR len(address) > 50 OR len(membership_type) > 10 THEN 'too_long'
        END AS fault
    FROM member_imports
), keyed AS (
    SELECT * REPLACE (
        CASE
            WHEN fault IS NOT NULL OR member_id IS NULL THEN fault
            WHEN member_id IN (SELECT member_id FROM members)
                OR row_no > min(row_no) OVER (PARTITION BY member_id, fault) THEN 'duplicate_key'
        END AS fault
    )
    FROM checked
), judged AS (
    SELECT * REPLACE (
        CASE
            WHEN fault IS NOT NULL OR lower(email) IS NULL THEN fault
            WHEN lower(email) IN (SELECT lower(email) FROM members)
                OR row_no > min(row_no) OVER (PARTITION BY lower(email), fault)
                THEN 'duplicate_email'
        END AS fault
    )
    FROM keyed
)
SELECT row_no, member_id, coalesce(fault, 'loaded') AS outcome,
    CASE WHEN fault IS NULL THEN try_cast(membership_date AS DATE) END AS membership_date
FROM judged
