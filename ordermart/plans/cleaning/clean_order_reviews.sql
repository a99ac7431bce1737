-- CSV cannot tell empty text from null.
WITH exported AS (
    SELECT nullif(review_id, '') AS review_id, nullif(order_id, '') AS order_id, review_score,
           nullif(review_comment_title, '') AS review_comment_title,
           nullif(review_comment_message, '') AS review_comment_message,
           review_creation_date, review_answer_timestamp, shared_review_id_flag
    FROM typed_reviews
)
SELECT * FROM exported
