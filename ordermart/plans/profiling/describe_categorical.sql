WITH frequencies AS (SELECT table_name, column_name, value, count(*) AS n FROM core_cells GROUP BY ALL)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS value_count, count(value) AS unique_count,
       first(value ORDER BY n DESC, value) AS top_value, max(n) AS top_frequency
FROM core_columns LEFT JOIN frequencies USING (table_name, column_name)
WHERE data_type = 'string'
GROUP BY ALL
