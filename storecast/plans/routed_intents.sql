-- The assistant with the highest keyword score; ties go forecast, product, anomaly.
WITH m AS (SELECT message_id, lower(message) AS t FROM agent_messages WHERE message IS NOT NULL),
s AS (
    SELECT message_id,
           len(list_filter(['forecast', 'predict', 'sales', 'demand', 'next week', 'next month', 'trend',
                            'revenue', 'will sell', 'how much', 'projection'], lambda k: contains(t, k))) AS f,
           len(list_filter(['product', 'stock', 'inventory', 'catalog', 'available', 'price', 'category', 'sku',
                            'how many', 'in stock', 'variant', 'item'], lambda k: contains(t, k))) AS p,
           len(list_filter(['anomaly', 'unusual', 'spike', 'drop', 'alert', 'abnormal', 'sudden', 'unexpected',
                            'fell', 'jumped', 'why did', 'what happened'], lambda k: contains(t, k))) AS a
    FROM m
)
SELECT message_id,
       CASE WHEN f >= p AND f >= a THEN 'forecast_agent'
            WHEN p >= a THEN 'product_agent'
            ELSE 'anomaly_agent' END AS agent_used
FROM s
