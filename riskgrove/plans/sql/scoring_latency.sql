SELECT * EXCLUDE (sent_at), latency_us < 5000000 AS within_target FROM $latencies
