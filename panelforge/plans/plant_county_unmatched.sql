-- Registry rows whose county matches no listed county of their state.
SELECT r.report_year, r.plant_code, r.state, r.county
FROM plant_registry r
WHERE NOT EXISTS (
  SELECT 1 FROM county_list c
  WHERE c.state = r.state AND lower(trim(regexp_replace(c.county_name, ' County$', ''))) = lower(trim(r.county))
)
