SELECT date_key, room_type_id, rooms_sold, sellable_rooms, rooms_sold - sellable_rooms AS excess_rooms
FROM (SELECT date_key, room_type_id, sum(rooms_sold)::BIGINT AS rooms_sold
      FROM fact_room_revenue_daily GROUP BY ALL)
JOIN (SELECT date_key, room_type_id, max(sellable_rooms) AS sellable_rooms
      FROM fact_room_inventory_daily GROUP BY ALL) USING (date_key, room_type_id)
WHERE rooms_sold > sellable_rooms
