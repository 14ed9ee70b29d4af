-- Table row changes per UTC day of the write and operation.
WITH h AS ({{alert_write_history}})
SELECT event_time::DATE AS day, op, count(*) AS changes FROM h GROUP BY ALL
