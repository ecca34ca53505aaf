-- The copy of each ordered pizza that was sent first.
SELECT order_id, line_no, pizza_id, exclusions, extras, sent_at
FROM order_lines
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id, line_no
  ORDER BY sent_at, pizza_id NULLS FIRST, exclusions NULLS FIRST, extras NULLS FIRST) = 1
