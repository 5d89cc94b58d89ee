WITH offers AS (
  SELECT product_id, seller, MIN(final_price) AS offer FROM product_listings
  WHERE product_id IS NOT NULL AND seller IS NOT NULL AND final_price IS NOT NULL GROUP BY ALL
), compared AS (
  SELECT a.product_id, a.seller, a.offer, MIN(b.offer) AS rival
  FROM offers a LEFT JOIN offers b ON a.product_id = b.product_id AND a.seller <> b.seller GROUP BY ALL
)
SELECT seller, COUNT(*) AS product_count, COUNT(rival) AS shared_count, COUNT(*) FILTER (offer <= rival) AS cheapest_count,
       ROUND(100 * (SUM(offer) FILTER (rival IS NOT NULL) / NULLIF(SUM(rival), 0) - 1), 2) AS price_gap_percentage
FROM compared GROUP BY seller
