-- The reviews that survive cleaning.
SELECT cells['review_id'] AS review_id,
       cells['order_id'] AS order_id,
       cells['review_score']::BIGINT AS review_score,
       cells['review_comment_title'] AS review_comment_title,
       cells['review_comment_message'] AS review_comment_message,
       cells['review_creation_date']::TIMESTAMP AS review_creation_date,
       cells['review_answer_timestamp']::TIMESTAMP AS review_answer_timestamp
FROM $cleaned_rows
WHERE dataset = 'order_reviews'
