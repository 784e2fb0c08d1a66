-- Orders whose payments and items do not add up to the same cents.
SELECT order_id, item_total, payment_total,
       round(payment_total - item_total, 2) AS difference,
       CASE WHEN item_total IS NULL THEN 'no_items'
            WHEN payment_total IS NULL THEN 'no_payment'
            WHEN payment_total > item_total THEN 'overpaid'
            WHEN payment_total < item_total THEN 'underpaid' END AS finding
FROM market_orders
LEFT JOIN (SELECT order_id, round(sum(price + freight_value), 2) AS item_total FROM $typed_items GROUP BY ALL) USING (order_id)
LEFT JOIN (SELECT order_id, round(sum(payment_value), 2) AS payment_total FROM $typed_payments GROUP BY ALL) USING (order_id)
WHERE finding IS NOT NULL
