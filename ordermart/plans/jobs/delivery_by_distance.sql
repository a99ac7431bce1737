WITH points AS (
    SELECT DISTINCT geolocation_zip_code_prefix AS zip, geolocation_lat AS lat, geolocation_lng AS lng
    FROM raw_geolocation
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
),
centres AS (SELECT zip, radians(median(lat)) AS lat, radians(median(lng)) AS lng FROM points GROUP BY zip),
places AS (SELECT zip, [cos(lat) * cos(lng), cos(lat) * sin(lng), sin(lat)] AS direction FROM centres),
shipments AS (SELECT order_id, seller_id, sum(freight_value) AS freight FROM typed_items GROUP BY ALL),
-- The arc is found from the straight chord between the two places.
routes AS (
    SELECT freight, delivery_time_days, 2 * 6371 * asin(list_distance(a.direction, b.direction) / 2) AS km
    FROM shipments
    JOIN wide_orders USING (order_id)
    LEFT JOIN raw_customers USING (customer_id)
    LEFT JOIN raw_sellers USING (seller_id)
    LEFT JOIN places a ON a.zip = seller_zip_code_prefix
    LEFT JOIN places b ON b.zip = customer_zip_code_prefix
)
SELECT (floor(km / 250) * 250)::INT AS band_start_km, count(*) AS shipment_count, avg(km) AS avg_distance_km,
       avg(freight) AS avg_freight_value, avg(delivery_time_days) AS avg_delivery_days
FROM routes
GROUP BY band_start_km
