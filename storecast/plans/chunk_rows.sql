-- Catalog rows as 'name: value' pairs joined by ' | ', missing values left out.
SELECT product_id,
       concat_ws(' | ',
           'product_id: ' || product_id,
           'product_name: ' || product_name,
           'brand: ' || brand,
           'category: ' || category,
           'subcategory: ' || subcategory,
           'unit_price: ' || CAST(unit_price AS VARCHAR),
           'currency: ' || currency,
           'stock_qty: ' || CAST(stock_qty AS VARCHAR),
           'is_active: ' || CASE WHEN is_active THEN 'True' WHEN NOT is_active THEN 'False' END,
           'description: ' || description,
           'updated_at: ' || strftime(updated_at AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')) AS chunk
FROM product_catalog
