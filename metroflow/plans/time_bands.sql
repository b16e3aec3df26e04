-- Routing category and headway period of every request (DuckDB).
SELECT request_id, CAST(hour(departure) AS INTEGER) AS hour, isodow(departure) >= 6 AS is_weekend,
       CASE WHEN isodow(departure) >= 6 THEN 'weekend'
            WHEN hour(departure) IN (7, 8, 18, 19) THEN 'rush_hour'
            WHEN hour(departure) >= 22 OR hour(departure) < 5 THEN 'late_night'
            ELSE 'normal' END AS routing_category,
       CASE WHEN hour(departure) BETWEEN 7 AND 9 THEN 'morning_rush'
            WHEN hour(departure) BETWEEN 18 AND 20 THEN 'evening_rush'
            WHEN hour(departure) >= 21 OR hour(departure) <= 5 THEN 'late_night'
            ELSE 'daytime' END AS headway_period
FROM trip_requests
