"""cinelake: movie-catalogue ingestion, staging, marts and checks as Spark DataFrame jobs.

The package turns landed catalogue documents (daily ID exports, per-title details and
credits, the genre list and three daily ranked lists) into typed staging views and
analytic tables.  Every transformation is a function from DataFrames to a DataFrame, so
Spark plans and runs the whole job; nothing is collected to the driver except single
scalar parameters such as the run date.
"""

__all__ = ["catalog", "config"]
