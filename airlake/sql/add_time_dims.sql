SELECT *, CAST(datetime AS DATE) AS measurement_date, hour(datetime)::BIGINT AS measurement_hour, (dayofweek(datetime) + 1)::BIGINT AS day_of_week FROM raw
