WITH lanes AS (
    SELECT country_of_origin, destination_country, min(fta_scheme) AS fta_scheme
    FROM fta_rates GROUP BY country_of_origin, destination_country
)
SELECT t.shipment_id, t.country_of_origin, t.discharge_port_country AS destination_country,
       coalesce(l.fta_scheme, 'None') AS fta_scheme
FROM trading t
LEFT JOIN lanes l ON t.country_of_origin = l.country_of_origin
    AND t.discharge_port_country = l.destination_country
