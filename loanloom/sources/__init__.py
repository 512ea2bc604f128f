"""Data sources and sinks: tables, CSV deliveries, requests and saved models."""
