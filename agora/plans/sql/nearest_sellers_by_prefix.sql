-- The five sellers nearest to every customer prefix, comparing all pairs of places.
WITH g AS (SELECT geolocation_zip_code_prefix AS prefix, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
      FROM (SELECT DISTINCT ON (geolocation_id) * FROM geolocation
            WHERE geolocation_lat BETWEEN -90 AND 90 AND geolocation_lng BETWEEN -180 AND 180)
      GROUP BY 1),
h AS (SELECT DISTINCT g.* FROM shop_customers c JOIN g ON g.prefix = c.customer_zip_code_prefix),
s AS (SELECT DISTINCT seller_id, lat, lng FROM sellers JOIN g ON g.prefix = seller_zip_code_prefix),
d AS (SELECT h.prefix, s.seller_id, 2 * 6371 * asin(sqrt(least(1.0, pow(sin(radians(s.lat - h.lat) / 2), 2)
             + cos(radians(h.lat)) * cos(radians(s.lat)) * pow(sin(radians(s.lng - h.lng) / 2), 2)))) AS km FROM h, s),
r AS (SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY km, seller_id) AS rank FROM d)
SELECT prefix AS customer_zip_code_prefix, CAST(rank AS INTEGER) AS rank, seller_id, CAST(round(km, 2) AS DECIMAL(22,2)) AS distance_km FROM r WHERE rank <= 5
