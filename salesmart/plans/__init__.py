"""Composed jobs: warehouse reports, dashboard alerts, the star load and the raw quick stats."""
