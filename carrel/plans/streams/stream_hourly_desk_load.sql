SELECT date_trunc('hour', make_timestamp(epoch_us(event_time))) AS hour_start, category,
    count(DISTINCT seq) FILTER (kind = 'issue') AS issue_calls,
    count(DISTINCT seq) FILTER (kind = 'return') AS return_calls
FROM circulation LEFT JOIN books USING (book_id)
WHERE kind IN ('issue', 'return') AND event_time IS NOT NULL
GROUP BY ALL
