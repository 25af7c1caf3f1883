-- Every listed county in every year 2010-2020.
SELECT county_id, state, regexp_replace(county_name, ' County$', '') AS county, CAST(y AS INTEGER) AS year
FROM county_list, range(2010, 2021) t(y)
