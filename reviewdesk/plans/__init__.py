"""Batch jobs. Functions taking ``(spark, source)`` are jobs; the rest are reusable transforms."""
