-- Sales, distinct products and distinct clients per distributor over current sales.
SELECT id_distribuidor, count(*) AS sales, count(DISTINCT id_producto) AS products,
       count(DISTINCT id_cliente) AS clients
FROM current_sales WHERE id_distribuidor IS NOT NULL GROUP BY ALL
