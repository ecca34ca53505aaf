-- Courier statuses per day by delay of arrival.
SELECT CAST(updated_at AS DATE) AS status_date, COUNT(*) AS statuses,
       COUNT(*) FILTER (received_at <= updated_at + INTERVAL 30 SECOND) AS within_30s,
       COUNT(*) FILTER (received_at > updated_at + INTERVAL 30 SECOND AND received_at <= updated_at + INTERVAL 1 HOUR) AS within_1h,
       COUNT(*) FILTER (received_at > updated_at + INTERVAL 1 HOUR AND received_at <= updated_at + INTERVAL 72 HOUR) AS within_3d,
       COUNT(*) FILTER (received_at > updated_at + INTERVAL 72 HOUR) AS later
FROM status_receipts GROUP BY 1
