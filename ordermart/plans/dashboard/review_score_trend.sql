WITH months AS (
    SELECT year, month, avg(score) AS avg_review_score
    FROM calendar_months LEFT JOIN wide_orders USING (year, month)
    GROUP BY ALL
)
SELECT *,
       lag(avg_review_score, 12) OVER (ORDER BY year, month) AS avg_review_score_py,
       list_sum([avg_review_score, -avg_review_score_py]) AS review_score_point_diff,
       if(review_score_point_diff < 0, '#FF5C5C', '#00D9A3') AS review_score_diff_color
FROM months
