-- The stacked segment shares of the ten categories with the highest revenue.
SELECT ordinal, product_category_name,
       unnest(['Star', 'Risky', 'Opportunity', 'Low Value']) AS segment,
       unnest([star, risky, opportunity, low_value]) AS share,
       unnest([0, star, star + risky, star + risky + opportunity]) AS left_offset
FROM $ranked_categories
WHERE ordinal <= 10
