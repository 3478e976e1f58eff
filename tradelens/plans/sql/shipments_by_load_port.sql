SELECT load_port, count(shipment_id) AS count
FROM trading WHERE load_port IS NOT NULL
GROUP BY load_port ORDER BY load_port
