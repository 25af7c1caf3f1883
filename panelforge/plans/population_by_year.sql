-- County population per year: 2010 census count, later estimates; state rows dropped.
WITH states AS (SELECT DISTINCT state, state_name FROM county_list),
long AS (
  SELECT stname, regexp_replace(ctyname, ' County$', '') AS county, 2010 AS year, census2010pop AS pop
  FROM population_estimates WHERE ctyname IS DISTINCT FROM stname
  UNION ALL
  SELECT stname, regexp_replace(ctyname, ' County$', ''), CAST(right(k, 4) AS INTEGER), v
  FROM (SELECT * FROM (SELECT * EXCLUDE (census2010pop, popestimate2010) FROM population_estimates WHERE ctyname IS DISTINCT FROM stname)
        UNPIVOT INCLUDE NULLS (v FOR k IN (COLUMNS('popestimate.*'))))
)
SELECT s.state, l.county, CAST(l.year AS INTEGER) AS year, l.pop
FROM long l LEFT JOIN states s ON s.state_name = l.stname
