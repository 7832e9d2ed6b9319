WITH RECURSIVE sold AS (
    SELECT DISTINCT seller_id, order_id FROM stg_order_items WHERE seller_id IS NOT NULL
), links AS (
    SELECT own.seller_id, other.seller_id AS partner
    FROM sold AS own JOIN sold AS other ON other.order_id = own.order_id AND other.seller_id <> own.seller_id
    GROUP BY ALL
    HAVING count(*) >= 2
), reached(seller_id, origin) AS (
    SELECT DISTINCT seller_id, seller_id FROM sold
    UNION
    SELECT partner, origin FROM reached JOIN links USING (seller_id) WHERE origin < partner
)
SELECT seller_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size,
       (SELECT count(*) FROM links WHERE links.seller_id = reached.seller_id) AS linked_sellers
FROM reached
GROUP BY seller_id
