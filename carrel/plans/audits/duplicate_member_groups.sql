WITH RECURSIVE records AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY source DESC, record_id) AS place
    FROM (
        SELECT 'member' AS source, member_id AS record_id, email, phone FROM members
        UNION ALL SELECT 'application', seq, email, phone FROM member_applications
    )
), links (place, other) AS MATERIALIZED (
    SELECT a.place, b.place FROM records a JOIN records b ON lower(a.email) = lower(b.email)
    UNION
    SELECT a.place, b.place FROM records a JOIN records b ON lower(a.phone) = lower(b.phone)
), reach (place, start) AS (
    SELECT place, place FROM records
    UNION
    SELECT other, start FROM reach JOIN links USING (place) WHERE other > start
), grouped AS (
    SELECT place, min(start) AS start FROM reach GROUP BY place
)
SELECT own.source, own.record_id, head.source AS group_source, head.record_id AS group_id,
    count(*) OVER (PARTITION BY start) AS group_size
FROM grouped JOIN records own USING (place) JOIN records head ON head.place = start
QUALIFY group_size > 1
