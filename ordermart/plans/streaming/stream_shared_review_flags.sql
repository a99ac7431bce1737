SELECT review_id, order_id, review_score, shared_review_id_flag FROM typed_reviews
