SELECT library_id, kind, date_trunc('hour', requested_at) AS hour_start,
    count(DISTINCT seq) AS n_requests
FROM desk_requests
GROUP BY ALL
