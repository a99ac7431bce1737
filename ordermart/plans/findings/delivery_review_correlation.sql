SELECT if(grouping(customer_state) = 1, 'all', 'state') AS level, customer_state, count(*) AS order_count,
       if(count(DISTINCT days) > 1 AND count(DISTINCT score) > 1, corr(score, days), NULL) AS correlation,
       if(count(DISTINCT days) > 1, regr_slope(score, days), NULL) AS slope,
       if(count(DISTINCT days) > 1, regr_intercept(score, days), NULL) AS intercept
FROM (SELECT customer_state, delivery_time_days AS days, score FROM wide_orders)
WHERE days IS NOT NULL AND score IS NOT NULL
GROUP BY ROLLUP (customer_state)
