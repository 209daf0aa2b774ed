SELECT * FROM raw WHERE datetime IS NULL OR CAST(datetime AS DATE) NOT BETWEEN DATE '2025-11-10' AND DATE '2025-11-12'
