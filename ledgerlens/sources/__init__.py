"""Raw schema, table scans, CSV round trips, publishing and landing."""
