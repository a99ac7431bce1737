SELECT count(*) AS gap_count,
       count(*) FILTER (gap > 604800) AS suspicious_count, count(*) FILTER (gap <= 604800) AS minor_count,
       avg(gap) AS mean_seconds, stddev_samp(gap) AS std_seconds, min(gap) AS min_seconds,
       quantile_cont(gap, 0.25) AS q1_seconds, quantile_cont(gap, 0.5) AS median_seconds,
       quantile_cont(gap, 0.75) AS q3_seconds, max(gap) AS max_seconds
FROM (SELECT epoch(order_approved_at - order_delivered_carrier_date) AS gap FROM typed_orders)
WHERE gap > 0
