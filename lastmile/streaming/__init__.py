"""Structured Streaming jobs over the raw feed and the shipment change stream."""
