-- Every item with its product's attributes.
SELECT * FROM $typed_items LEFT JOIN products USING (product_id)
