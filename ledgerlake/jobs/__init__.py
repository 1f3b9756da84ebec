"""Runnable jobs: each takes ``(spark, root)``, reads the workload's tables under
``root`` and returns its result as a DataFrame."""
