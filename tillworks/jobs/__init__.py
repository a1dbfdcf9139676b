"""Restartable batch jobs that persist their results in a warehouse folder."""
