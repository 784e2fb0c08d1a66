-- Every order with its mean review score.
FROM $order_delays
LEFT JOIN (SELECT order_id, avg(review_score) AS review FROM order_reviews GROUP BY order_id) USING (order_id)
