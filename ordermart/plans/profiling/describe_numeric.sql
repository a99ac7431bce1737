WITH numbers AS (
    SELECT table_name, column_name, try_cast(value AS DOUBLE) AS x
    FROM core_columns LEFT JOIN core_cells USING (table_name, column_name)
    WHERE data_type <> 'string'
    UNION ALL SELECT 'raw_orders', 'delivery_time_days', delivery_time_days FROM wide_orders
    UNION ALL SELECT 'raw_orders', 'delivery_time_days', NULL
)
SELECT table_name, column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
       quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max
FROM numbers
GROUP BY ALL
