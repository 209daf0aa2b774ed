SELECT location_id, parameter, count(units) AS units_seen, string_agg(units, ', ' ORDER BY units) AS units, sum(n)::BIGINT AS readings FROM (SELECT location_id, parameter, units, count(*) AS n FROM raw GROUP BY location_id, parameter, units) GROUP BY location_id, parameter
