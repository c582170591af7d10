-- uses: raw_sizes, raw_failure_cases
SELECT suite, n_rows, count(check_name) AS failures, count(check_name) = 0 AS passed
FROM raw_sizes LEFT JOIN raw_failure_cases USING (suite)
GROUP BY ALL
