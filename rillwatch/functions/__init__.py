"""Column expressions for JSON, timestamps, numbers, calibration, geolocation and alert messages."""
