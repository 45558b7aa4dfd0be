"""Geolocation cleaning: deduplication, aggregation by zip prefix and city name standardization."""
