WITH fence AS (
    SELECT quantile_cont(delivery_time_days, 0.25) AS q1, quantile_cont(delivery_time_days, 0.75) AS q3,
           q3 + 1.5 * (q3 - q1) AS upper_bound
    FROM wide_orders
)
SELECT *, (SELECT count(*) FROM wide_orders WHERE delivery_time_days > upper_bound) AS outlier_count FROM fence
