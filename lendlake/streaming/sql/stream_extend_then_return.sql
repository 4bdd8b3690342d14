SELECT DISTINCT e.seq AS extend_seq, r.seq AS return_seq, loan_id,
    (epoch_us(r.requested_at) - epoch_us(e.requested_at)) // 1000000 AS seconds_between
FROM desk_requests e JOIN desk_requests r USING (loan_id) JOIN loans USING (loan_id)
WHERE e.kind = 'extend' AND r.kind = 'return'
    AND r.requested_at BETWEEN e.requested_at AND e.requested_at + INTERVAL 168 HOUR
