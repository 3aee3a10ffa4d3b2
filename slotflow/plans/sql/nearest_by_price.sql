SELECT trim_id, CAST(rank AS INTEGER) AS rank, other_id, diff FROM (
  SELECT a.trim_id, b.trim_id AS other_id, abs(b.msrp - a.msrp) AS diff,
         row_number() OVER (PARTITION BY a.trim_id ORDER BY abs(b.msrp - a.msrp), b.trim_id) AS rank
  FROM cars a JOIN cars b ON a.cluster = b.cluster AND a.trim_id <> b.trim_id
  WHERE a.msrp IS NOT NULL AND b.msrp IS NOT NULL
) WHERE rank <= 5
