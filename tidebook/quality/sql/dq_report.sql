SELECT model, column_name, test_name, count(failing.model) AS failures,
       CASE WHEN count(failing.model) = 0 THEN 'pass' ELSE 'fail' END AS status
FROM declared_tests
LEFT JOIN dq_failing_rows AS failing USING (model, column_name, test_name)
GROUP BY ALL
