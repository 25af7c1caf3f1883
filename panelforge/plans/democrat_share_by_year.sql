-- Percent Democrats per registration row that names a county.
SELECT county, CAST(report_year AS INTEGER) AS year,
       CASE WHEN total_registered IS NULL OR total_registered = 0 THEN NULL
            ELSE democratic / total_registered * 100 END AS percent_dem
FROM voter_registration
WHERE county IS NOT NULL AND county NOT IN ('Percent', 'State Total')
