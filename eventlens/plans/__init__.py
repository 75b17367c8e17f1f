"""Composed jobs: preparation, the seven dashboard views and the refresh."""
