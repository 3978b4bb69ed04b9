"""Column-level, tick-level and job-level building blocks for exchange trade analytics on Spark."""
