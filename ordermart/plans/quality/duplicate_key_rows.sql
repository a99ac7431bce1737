SELECT row_number() OVER (ORDER BY review_id NULLS LAST, order_id NULLS LAST, review_score NULLS LAST)::INT
           AS position,
       review_id, order_id, review_score
FROM typed_reviews
WHERE shared_review_id_flag
ORDER BY position
LIMIT 10
