-- First failing check of each current sale, and its price when the price text is plain.
SELECT id_venta,
  CASE WHEN fechaVenta IS NULL THEN 'bad_date'
       WHEN id_distribuidor IS NULL THEN 'no_distributor'
       WHEN cantidad IS NULL OR cantidad < 1 THEN 'bad_quantity'
       WHEN NOT coalesce(regexp_full_match(precioProducto, '[0-9]+([.][0-9]{1,2})?'), false)
            OR TRY_CAST(precioProducto AS DECIMAL(12, 2)) IS NULL
         THEN 'bad_price' END AS reason,
  CASE WHEN regexp_full_match(precioProducto, '[0-9]+([.][0-9]{1,2})?')
       THEN TRY_CAST(precioProducto AS DECIMAL(12, 2)) END AS precio
FROM current_sales
