-- Vehicle readings of the 3 days up to the reference date, both ends inclusive.
SELECT * FROM vehicle_event
WHERE created_at BETWEEN TIMESTAMPTZ '2026-03-09 00:00:00+00' AND TIMESTAMPTZ '2026-03-12 00:00:00+00'
