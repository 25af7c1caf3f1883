-- County-year CO2: registry rows x crosswalk names (or one null name) x filings of equal name.
WITH grid AS (
  SELECT state, regexp_replace(county_name, ' County$', '') AS county, CAST(y AS INTEGER) AS year
  FROM county_list, range(2010, 2021) t(y)
),
filings AS (
  SELECT report_year, plant_name,
         CASE WHEN regexp_full_match(replace(trim(co2_emissions_metric_tons), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN CAST(replace(trim(co2_emissions_metric_tons), ',', '') AS DOUBLE) END AS amount
  FROM emission_reports
),
named AS (
  SELECT r.report_year, r.state, lower(trim(r.county)) AS ckey, x.plant_name
  FROM plant_registry r LEFT JOIN plant_crosswalk x
    ON x.report_year = r.report_year AND x.plant_code = r.plant_code
  WHERE r.report_year BETWEEN 2010 AND 2020
),
matched AS (
  SELECT n.state, n.ckey, n.report_year, f.amount
  FROM named n LEFT JOIN filings f
    ON f.report_year = n.report_year AND f.plant_name IS NOT DISTINCT FROM n.plant_name
),
per_county AS (
  SELECT state, ckey, report_year AS year, coalesce(sum(amount), 0.0) AS emissions
  FROM matched GROUP BY 1, 2, 3
)
SELECT g.state, g.county, g.year, p.emissions
FROM grid g LEFT JOIN per_county p
  ON p.state = g.state AND p.ckey = lower(trim(g.county)) AND p.year = g.year
