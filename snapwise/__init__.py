"""snapwise: Spark-native analytics for data released as periodic snapshots.

The package turns stacked, all-text snapshot releases into typed staging
tables, a star schema and analytical marts, profiles churn and join coverage,
and runs declarative data checks. Every job is a DataFrame plan that Spark
optimises and distributes; nothing is collected to the driver except
metadata such as file headers and one-row summaries.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
