-- Solar capacity and generation on the full county-year grid.
WITH grid AS (
  SELECT state, regexp_replace(county_name, ' County$', '') AS county, CAST(y AS INTEGER) AS year
  FROM county_list, range(2010, 2021) t(y)
)
SELECT g.state, g.county, g.year, s.capacity_mw, s.net_mwh
FROM grid g LEFT JOIN solar_output s
  ON s.state = g.state AND lower(trim(s.county)) = lower(trim(g.county)) AND s.year = g.year
