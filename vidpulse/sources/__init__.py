"""Readers of landed tables, the message topic and the warehouse folder."""
