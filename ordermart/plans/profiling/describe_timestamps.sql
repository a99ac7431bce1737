WITH times AS (
    SELECT column_name, epoch(time)::BIGINT AS s
    FROM typed_orders UNPIVOT (time FOR column_name IN (COLUMNS('_(timestamp|at|date)$')))
),
in_seconds AS (
    SELECT column_name, count(s) AS value_count, avg(s) AS mean, min(s) AS min, quantile_cont(s, 0.25) AS q1,
           quantile_cont(s, 0.5) AS median, quantile_cont(s, 0.75) AS q3, max(s) AS max
    FROM core_columns LEFT JOIN times USING (column_name)
    WHERE table_name = 'raw_orders' AND is_timestamp_text
    GROUP BY ALL
)
SELECT column_name, value_count,
       make_timestamp(floor(COLUMNS('^(?:mean|min|q1|median|q3|max)$'))::BIGINT * 1000000) AS "\0"
FROM in_seconds
