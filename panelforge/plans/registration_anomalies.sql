-- Registration rows that the share job drops or cannot divide, first issue that applies.
SELECT report_year, county, issue FROM (
  SELECT report_year, county,
         CASE WHEN county IS NULL AND total_registered IS NULL AND democratic IS NULL AND republican IS NULL THEN 'blank'
              WHEN county IN ('Percent', 'State Total') THEN 'summary'
              WHEN county IS NULL THEN 'no_county'
              WHEN total_registered IS NULL OR total_registered = 0 THEN 'no_total' END AS issue
  FROM voter_registration
) WHERE issue IS NOT NULL
