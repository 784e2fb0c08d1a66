-- Every payment with null for NaN.
SELECT * REPLACE (if(payment_value::VARCHAR LIKE '%nan', NULL, payment_value) AS payment_value) FROM order_payments
