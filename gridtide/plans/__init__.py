"""Jobs over a charging telemetry extract: the 15-minute dataset and reports on the same tables."""
