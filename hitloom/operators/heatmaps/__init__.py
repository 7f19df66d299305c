"""Heatmaps of click positions and scroll depth."""
