SELECT p.trim_id AS probe_id, c.trim_id, c.cluster, c.msrp, c.body_type
FROM cars p JOIN cars c ON c.cluster = p.cluster
WHERE p.trim_id IN (0, 1, 2)
