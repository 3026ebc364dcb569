WITH calls AS (
    SELECT DISTINCT seq, member_id, kind, make_timestamp(epoch_us(event_time)) AS called
    FROM circulation
    WHERE kind IN ('issue', 'return') AND member_id IS NOT NULL AND event_time IS NOT NULL
), gaps AS (
    SELECT *, called - lag(called) OVER (PARTITION BY member_id ORDER BY called) AS gap FROM calls
), numbered AS (
    SELECT *,
        count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY member_id ORDER BY called)
            AS visit
    FROM gaps
)
SELECT member_id, min(called) AS first_time, max(called) AS last_time,
    count(*) FILTER (kind = 'issue') AS issue_calls,
    count(*) FILTER (kind = 'return') AS return_calls
FROM numbered
GROUP BY member_id, visit
