WITH points AS (
    SELECT seller_id, seller_state, partner_segment, ln(order_count) AS x, ln(average_order_value) AS y
    FROM (SELECT * FROM partner_scorecard QUALIFY count(*) OVER (PARTITION BY seller_id) = 1)
    WHERE order_count >= 5 AND average_order_value > 0
), pairs AS (
    SELECT own.seller_id, peer.seller_id AS peer_seller_id, peer.partner_segment AS peer_segment,
           sqrt((own.x - peer.x) ^ 2 + (own.y - peer.y) ^ 2) AS distance
    FROM points AS own JOIN points AS peer USING (seller_state)
    WHERE own.partner_segment = 'At risk' AND peer.partner_segment <> 'At risk'
)
SELECT seller_id, (row_number() OVER (PARTITION BY seller_id ORDER BY round(distance, 12), peer_seller_id))::INTEGER
    AS peer_rank,
       peer_seller_id, peer_segment, distance
FROM pairs
QUALIFY peer_rank <= 3
