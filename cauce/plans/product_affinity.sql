-- Pairs of products bought by the same clients, with lift over independent purchases.
WITH bought AS (
  SELECT DISTINCT id_cliente, id_producto FROM current_sales
  WHERE id_cliente IS NOT NULL AND id_producto IS NOT NULL),
buyers AS (SELECT id_producto, count(*) AS n FROM bought GROUP BY id_producto),
pairs AS (
  SELECT a.id_producto AS product_a, b.id_producto AS product_b, count(*) AS clients
  FROM bought a JOIN bought b ON a.id_cliente = b.id_cliente AND a.id_producto < b.id_producto
  GROUP BY ALL)
SELECT product_a, product_b, clients,
       CAST(clients AS DOUBLE) * (SELECT count(DISTINCT id_cliente) FROM bought)
         / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN buyers a ON a.id_producto = product_a JOIN buyers b ON b.id_producto = product_b
