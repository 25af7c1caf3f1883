-- Expected and found line of the White row per survey year.
SELECT CAST(survey_year AS INTEGER) AS survey_year,
       CAST(CASE WHEN survey_year <= 2016 THEN 62 ELSE 67 END AS INTEGER) AS expected_line,
       CAST(min(CASE WHEN trim(label) = 'White' THEN line_number END) AS INTEGER) AS found_line,
       coalesce(min(CASE WHEN trim(label) = 'White' THEN line_number END) = CASE WHEN survey_year <= 2016 THEN 62 ELSE 67 END, false) AS ok
FROM race_survey GROUP BY survey_year
