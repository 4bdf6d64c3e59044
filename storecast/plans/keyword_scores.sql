-- Distinct keywords of each assistant found as substrings of the lower-cased message.
WITH m AS (SELECT message_id, lower(message) AS t FROM agent_messages WHERE message IS NOT NULL)
SELECT message_id,
       CAST(len(list_filter(['forecast', 'predict', 'sales', 'demand', 'next week', 'next month', 'trend',
                             'revenue', 'will sell', 'how much', 'projection'], lambda k: contains(t, k))) AS INTEGER)
           AS forecast_score,
       CAST(len(list_filter(['product', 'stock', 'inventory', 'catalog', 'available', 'price', 'category', 'sku',
                             'how many', 'in stock', 'variant', 'item'], lambda k: contains(t, k))) AS INTEGER)
           AS product_score,
       CAST(len(list_filter(['anomaly', 'unusual', 'spike', 'drop', 'alert', 'abnormal', 'sudden', 'unexpected',
                             'fell', 'jumped', 'why did', 'what happened'], lambda k: contains(t, k))) AS INTEGER)
           AS anomaly_score
FROM m
