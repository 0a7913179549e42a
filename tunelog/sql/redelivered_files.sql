SELECT file_name, count(DISTINCT received_at) AS deliveries, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, count(DISTINCT line_no) AS lines
FROM scrobble_feed GROUP BY file_name HAVING count(DISTINCT received_at) >= 2
