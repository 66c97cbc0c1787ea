-- Live chargers: not soft-deleted and not the placeholder -1.
SELECT * FROM charger WHERE removed_at IS NULL AND id <> -1
