"""Restartable batch jobs: each reads its inputs, publishes tables and returns a report."""
