SELECT trim_id, msrp, CASE WHEN msrp < 50000 THEN 'low' WHEN msrp >= 50000 THEN 'high' END AS band FROM cars
