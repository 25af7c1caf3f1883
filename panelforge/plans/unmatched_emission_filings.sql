-- Named filings with no crosswalk row of the same year and exact name.
SELECT e.report_year, e.plant_name, e.state,
       CASE WHEN regexp_full_match(replace(trim(e.co2_emissions_metric_tons), ',', ''), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(replace(trim(e.co2_emissions_metric_tons), ',', '') AS DOUBLE) END AS amount
FROM emission_reports e
WHERE e.plant_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM plant_crosswalk x WHERE x.report_year = e.report_year AND x.plant_name = e.plant_name)
