-- Every combination of an order's items, reviews and payments.
SELECT order_id, order_item_id, product_id, seller_id, price, delivery_delay_days, is_delayed, review_score, payment_value
FROM $order_delays
LEFT JOIN $typed_items USING (order_id)
LEFT JOIN order_reviews USING (order_id)
LEFT JOIN $typed_payments USING (order_id)
