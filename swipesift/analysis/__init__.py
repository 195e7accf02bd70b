"""Exploratory analysis of raw transactions. Each result is the source table for a chart."""
