-- Crosswalk (year, name) groups with more than one row.
SELECT report_year, plant_name, count(*) AS rows, count(DISTINCT plant_code) AS codes
FROM plant_crosswalk GROUP BY 1, 2 HAVING count(*) > 1
