-- Scores of late and other orders, by whether the review came before or after the parcel.
WITH answers AS (
    SELECT order_id, review_score,
           CASE WHEN strftime(try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
                     = review_answer_timestamp
                THEN try_cast(review_answer_timestamp AS TIMESTAMP) END AS answered_at
    FROM order_reviews
    WHERE review_score IS NOT NULL
)
SELECT is_delayed,
       CASE WHEN answered_at < order_delivered_customer_date THEN 'before delivery'
            WHEN answered_at >= order_delivered_customer_date THEN 'after delivery'
            ELSE 'unknown' END AS answered,
       count(*) AS reviews,
       count(*) FILTER (review_score <= 2) AS bad_reviews,
       avg(review_score) AS avg_review_score,
       100 * bad_reviews / reviews AS bad_review_pct
FROM answers JOIN $order_delays USING (order_id)
GROUP BY 1, 2
