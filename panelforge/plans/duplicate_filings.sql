-- Filings identical in all five columns, with their copy count.
SELECT report_year, plant_name, state, co2_emissions_metric_tons, received_at, count(*) AS copies
FROM emission_reports GROUP BY ALL HAVING count(*) >= 2
