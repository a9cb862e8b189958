SELECT DISTINCT * REPLACE ({{utc: requested_at}} AS requested_at) FROM api_requests
