"""Trip-demand analytics on Spark.

The library turns monthly landings of ride-service trip files into one cleaned
trip table and answers demand, market, airport, speed, fare and waiting-time
questions over it, plus a three-month evidence report. Every job is a Spark
DataFrame plan built from built-in operators.
"""

__all__ = ["schema"]
