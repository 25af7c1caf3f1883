-- 1 for county-years inside any of the county's tariff windows.
WITH grid AS (
  SELECT state, regexp_replace(county_name, ' County$', '') AS county, CAST(y AS INTEGER) AS year
  FROM county_list, range(2010, 2021) t(y)
)
SELECT g.state, g.county, g.year,
       CAST(CASE WHEN EXISTS (
         SELECT 1 FROM tariff_windows w
         WHERE w.state = g.state AND lower(trim(w.county)) = lower(trim(g.county))
           AND w.start_year <= g.year AND (w.end_year IS NULL OR g.year <= w.end_year)
       ) THEN 1 ELSE 0 END AS INTEGER) AS tariff
FROM grid g
