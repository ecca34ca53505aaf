"""platewise: Spark jobs for restaurant and food-delivery order analytics.

The library reads raw order, courier, rating and loyalty-club tables, cleans
them with Spark column expressions, and builds every report as a lazy
DataFrame plan so that Catalyst and adaptive query execution choose the
physical strategy.  See README.md for the list of jobs.
"""

__version__ = "0.1.0"
