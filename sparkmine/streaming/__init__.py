"""Structured Streaming jobs over the firewall log."""
