SELECT is_index, slot_ts, minutes
FROM (VALUES (false, 5), (true, 15)) AS kinds(is_index, minutes),
     range(TIMESTAMP '2024-02-28', TIMESTAMP '2024-03-14', INTERVAL 5 MINUTE) AS grid(slot_ts)
WHERE isodow(slot_ts) <= 5 AND hour(slot_ts) BETWEEN 9 AND 16 AND minute(slot_ts) % minutes = 0
