"""Readers and first transforms for the landed inputs."""
