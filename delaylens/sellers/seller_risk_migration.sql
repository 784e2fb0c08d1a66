-- Sellers by their risk levels in two quarters that follow each other.
WITH rates AS (
    SELECT seller_id, date_trunc('quarter', order_purchase_timestamp)::DATE AS quarter_start,
           100 * count(*) FILTER (is_delayed) / count(*) AS late_pct
    FROM $shipments
    GROUP BY ALL
), rated AS (FROM rates JOIN $risk_levels ON late_pct > above AND late_pct <= up_to)
SELECT this.quarter_start, earlier.seller_risk AS from_risk, this.seller_risk AS to_risk, count(*) AS sellers
FROM rated this
JOIN rated earlier ON earlier.seller_id = this.seller_id AND earlier.quarter_start + INTERVAL 3 MONTH = this.quarter_start
GROUP BY ALL
