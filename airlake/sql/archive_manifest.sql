SELECT location_id, d::DATE AS file_date, printf('locationid=%d/year=%s/month=%s/location-%d-%s.csv.gz', location_id, strftime(d, '%Y'), strftime(d, '%m'), location_id, strftime(d, '%Y%m%d')) AS file_path FROM (SELECT DISTINCT location_id FROM stations WHERE location_id IS NOT NULL) ids, unnest(generate_series(DATE '2025-11-13', DATE '2025-11-20', INTERVAL 1 DAY)) AS g(d)
