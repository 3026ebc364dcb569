WITH checked AS (
    SELECT *,
        CASE
            WHEN book_id IS NULL OR title IS NULL OR publication_year IS NULL THEN 'missing_value'
            WHEN strftime(try_cast(publication_year AS DATE), '%Y-%m-%d')
                IS DISTINCT FROM publication_year THEN 'bad_date'
            WHEN NOT regexp_full_match(price, '-?[0-9]+(\.[0-9]+)?')
                OR (price IS NOT NULL AND try_cast(price AS DECIMAL(6,2)) IS NULL) THEN 'bad_amount'
            WHEN greatest(len(title), len(author), len(publisher), len(isbn), len(category)) > 25
                THEN 'too_long'
        END AS fault
    FROM book_imports
), keyed AS (
    SELECT * REPLACE (
        CASE
            WHEN fault IS NOT NULL OR book_id IS NULL THEN fault
            WHEN book_id IN (SELECT book_id FROM books)
                OR row_no > min(row_no) OVER (PARTITION BY book_id, fault) THEN 'duplicate_key'
        END AS fault
    )
    FROM checked
), judged AS (
    SELECT * REPLACE (
        CASE
            WHEN fault IS NOT NULL OR lower(isbn) IS NULL THEN fault
            WHEN lower(isbn) IN (SELECT lower(isbn) FROM books)
                OR row_no > min(row_no) OVER (PARTITION BY lower(isbn), fault) THEN 'duplicate_isbn'
        END AS fault
    )
    FROM keyed
)
SELECT row_no, book_id, coalesce(fault, 'loaded') AS outcome,
    CASE WHEN fault IS NULL THEN try_cast(publication_year AS DATE) END AS publication_year,
    CASE WHEN fault IS NULL THEN try_cast(price AS DECIMAL(6,2)) END AS price
FROM judged
