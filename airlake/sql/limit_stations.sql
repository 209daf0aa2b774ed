SELECT DISTINCT location_id FROM stations WHERE location_id IS NOT NULL ORDER BY location_id LIMIT 20
