-- Days from issue to first clock-in and to last clock-out per worked order.
SELECT o.order_id, o.issued_on, a.first_start, a.last_end,
       CAST(date_diff('day', o.issued_on, CAST(a.first_start AS DATE)) AS INTEGER) AS days_to_start,
       CAST(date_diff('day', o.issued_on, CAST(a.last_end AS DATE)) AS INTEGER) AS days_to_last_end
FROM (SELECT order_id, min(started_at) AS first_start, max(ended_at) AS last_end
      FROM known_order_intervals WHERE started_at IS NOT NULL GROUP BY order_id) a
JOIN order_dimension o ON a.order_id = o.order_id
