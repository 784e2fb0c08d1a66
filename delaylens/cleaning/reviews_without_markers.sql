-- Every review with null in place of markers.
SELECT CASE WHEN COLUMNS(*)::VARCHAR NOT IN $missing_markers THEN COLUMNS(*) END FROM order_reviews
