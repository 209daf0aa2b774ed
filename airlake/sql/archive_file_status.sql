, manifest AS (
  SELECT location_id, d::DATE AS file_date,
    printf('locationid=%d/year=%s/month=%s/location-%d-%s.csv.gz', location_id, strftime(d, '%Y'), strftime(d, '%m'), location_id, strftime(d, '%Y%m%d')) AS file_path
  FROM (SELECT DISTINCT location_id FROM stations WHERE location_id IS NOT NULL) ids,
       unnest(generate_series(DATE '2025-11-13', DATE '2025-11-20', INTERVAL 1 DAY)) AS g(d)
), listed AS (
  SELECT file_path, any_value(size_bytes) AS size_bytes FROM archive_listing GROUP BY file_path
), per_file AS (
  SELECT file_path, count(*) AS line_count, count(*) FILTER (WHERE reason IS NULL) AS rows_accepted
  FROM typed_lines GROUP BY file_path
)
SELECT m.location_id, m.file_date, m.file_path, l.file_path IS NOT NULL AS listed, l.size_bytes,
  coalesce(p.line_count, 0)::BIGINT AS line_count, coalesce(p.rows_accepted, 0)::BIGINT AS rows_accepted,
  CASE WHEN l.file_path IS NULL AND coalesce(p.line_count, 0) = 0 THEN 'missing'
       WHEN coalesce(p.line_count, 0) = 0 THEN 'empty' ELSE 'loaded' END AS status
FROM manifest m LEFT JOIN listed l ON m.file_path = l.file_path LEFT JOIN per_file p ON m.file_path = p.file_path
