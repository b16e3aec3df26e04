-- Matrix rows from 2024-05-01 on, plus May copied 42 days back and 4-14 May copied 14 days back;
-- {matrix} is the segment matrix query (DuckDB).
WITH m AS ({matrix})
SELECT date, line, station, prev_station, direction, h05, h06, h07, h08, h09, h10, h11, h12, h13, h14, h15, h16,
       h17, h18, h19, h20, h21, h22, h23, date AS source_date
FROM m WHERE date >= DATE '2024-05-01'
UNION ALL
SELECT CAST(date - INTERVAL 42 DAY AS DATE), line, station, prev_station, direction, h05, h06, h07, h08, h09, h10,
       h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, date
FROM m WHERE date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
UNION ALL
SELECT CAST(date - INTERVAL 14 DAY AS DATE), line, station, prev_station, direction, h05, h06, h07, h08, h09, h10,
       h11, h12, h13, h14, h15, h16, h17, h18, h19, h20, h21, h22, h23, date
FROM m WHERE date BETWEEN DATE '2024-05-04' AND DATE '2024-05-14'
