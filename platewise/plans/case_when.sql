-- Each courier row with an outcome label.
SELECT order_id, runner_id,
       CASE WHEN (cancellation IS NULL OR cancellation IN ('', 'null', 'NaN')) THEN 'delivered'
            WHEN starts_with(cancellation, 'Customer') THEN 'customer cancelled'
            WHEN starts_with(cancellation, 'Restaurant') THEN 'restaurant cancelled'
            ELSE 'other' END AS outcome
FROM runner_orders
