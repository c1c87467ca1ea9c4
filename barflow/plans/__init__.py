"""Named queries: functions that take a SparkSession and an input data directory and return a DataFrame.

A query that wraps a job runs it end to end, along with its upstream jobs, in a temporary warehouse. To persist
the output, call the job with your own warehouse or use the CLI.
"""

from datetime import datetime

# Default snapshot timestamp of the input tables for the named queries.
AS_OF = datetime(2024, 7, 1, 13)
