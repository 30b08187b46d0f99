SELECT * REPLACE (
           if(gross_room_revenue < 0, 0, gross_room_revenue) AS gross_room_revenue,
           if(listed_room_revenue < 0, 0, listed_room_revenue) AS listed_room_revenue,
           if(net_room_revenue < 0, 0, net_room_revenue) AS net_room_revenue
       ),
       concat_ws(',',
                 if(rooms_sold = 0 AND greatest(gross_room_revenue, listed_room_revenue, net_room_revenue) > 0,
                    'zero_sold', NULL),
                 if(rooms_sold > total_rooms_available, 'oversold', NULL)) AS violations
FROM fact_room_revenue_daily
WHERE violations <> ''
