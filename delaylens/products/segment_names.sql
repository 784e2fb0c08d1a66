-- The four segments, in the order in which charts stack them.
FROM (VALUES (1, true, true, 'Star', 'High Revenue & High Review'),
             (2, true, false, 'Risky', 'High Revenue but Low Review'),
             (3, false, true, 'Opportunity', 'Low Revenue but High Review'),
             (4, false, false, 'Low Value', 'Low Revenue & Low Review'))
     AS segments(place, high_revenue, high_review, segment, product_segment)
