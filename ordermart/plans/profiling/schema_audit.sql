WITH declared AS (
    SELECT table_name, column_name,
           CASE WHEN suffix(column_name, '_id') THEN 50
                WHEN suffix(column_name, '_city') OR contains(column_name, 'category') THEN 100
                WHEN suffix(column_name, '_state') THEN 5
                WHEN column_name IN ('order_status', 'payment_type') THEN 20
                WHEN column_name = 'review_comment_title' THEN 200
           END AS declared_length
    FROM core_columns
    WHERE data_type = 'string' AND NOT is_timestamp_text
)
SELECT table_name, column_name, declared_length, max(length(value))::INT AS longest_value,
       count(*) FILTER (length(value) > declared_length) AS rows_over_limit
FROM declared LEFT JOIN core_cells USING (table_name, column_name)
GROUP BY ALL
