SELECT round(score)::INT AS review_score_whole, count(*) AS total_orders FROM wide_orders GROUP BY ALL
