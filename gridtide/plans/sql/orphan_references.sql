-- Telemetry ids without a row in the dimension table, with the rows carrying them.
SELECT 'vehicle_event' AS source, vehicle_id AS orphan_id, count(*) AS n_rows FROM vehicle_event
WHERE vehicle_id IS NOT NULL AND vehicle_id NOT IN (SELECT id FROM vehicle WHERE id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'evse_status', charger_id, count(*) FROM evse_status
WHERE charger_id IS NOT NULL AND charger_id NOT IN (SELECT id FROM charger WHERE id IS NOT NULL) GROUP BY 2
UNION ALL
SELECT 'heartbeat', charger_id, count(*) FROM heartbeat
WHERE charger_id IS NOT NULL AND charger_id NOT IN (SELECT id FROM charger WHERE id IS NOT NULL) GROUP BY 2
