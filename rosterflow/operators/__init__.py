"""Reusable table operations shared by the jobs."""
