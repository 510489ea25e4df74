"""Geospatial analysis of wells: density, spacing, pads, fields and service areas."""
