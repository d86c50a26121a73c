"""Data quality and timeliness of the typed history tables."""
