-- The number and the sum of the plotted values of each of the fifteen charts.
WITH scored AS (FROM $seller_performance), bars AS (FROM $delay_bar_series), charts(chart, plotted) AS (
    SELECT chart, list(value) FILTER (label IS NOT NULL)
    FROM (VALUES ('avg_review_score_by_delay'), ('avg_revenue_by_delay')) AS names(chart) FULL JOIN bars USING (chart)
    GROUP BY chart
    UNION ALL SELECT 'seller_delay_distribution', list(sellers) FROM $seller_late_histogram
    UNION ALL SELECT 'seller_risk_categories', list(n) FROM (SELECT count(*) AS n FROM scored GROUP BY seller_risk)
    UNION ALL SELECT 'top_risky_sellers', list(percentage_late_deliveries) FROM $top_risky_sellers
    UNION ALL SELECT 'top_revenue_product_categories', list(total_category_revenue) FROM $top_revenue_categories
    UNION ALL SELECT 'seller_risk_vs_revenue', list(total_revenue) FROM scored
    UNION ALL SELECT 'seller_risk_summary', list(value) FROM $seller_risk_summary_long
    UNION ALL SELECT 'revenue_vs_reviews', list(average_review_score) FROM $product_sales
    UNION ALL SELECT 'revenue_vs_reviews_product_category', list(average_review_score) FROM $category_analysis
    UNION ALL SELECT 'product_segments', list(products) FROM $product_segment_counts
    UNION ALL SELECT 'category_segment_mix', list(share) FROM $category_segment_mix
)
SELECT chart, coalesce(len(plotted), 0) AS points, coalesce(list_sum(plotted), 0) AS value_sum FROM charts
