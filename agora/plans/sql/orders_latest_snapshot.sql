-- Current version of each order by stage, then latest delivery, carrier and approval texts.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY CASE lower(trim(order_status)) WHEN 'created' THEN 1 WHEN 'approved' THEN 2 WHEN 'invoiced' THEN 3
                 WHEN 'processing' THEN 4 WHEN 'shipped' THEN 5 WHEN 'delivered' THEN 6 WHEN 'canceled' THEN 7
                 WHEN 'unavailable' THEN 7 ELSE 0 END DESC,
               order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
               order_approved_at DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
               order_estimated_delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM shop_orders) WHERE rn = 1
