"""Idempotent jobs that read and write stored tables."""
