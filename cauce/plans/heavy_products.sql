-- Products with at least 1% of the current sales that carry a product.
SELECT id_producto, CAST(count(*) AS DOUBLE) AS est_sales
FROM current_sales WHERE id_producto IS NOT NULL GROUP BY id_producto
HAVING count(*) >= 0.01 * (SELECT count(*) FROM current_sales WHERE id_producto IS NOT NULL)
