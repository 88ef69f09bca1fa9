"""starloom: dimensional warehousing and OLAP reporting on Spark.

The library cleans operational tables, builds star and snowflake schemas
from them (time, banded and price-history dimensions, weighted bridges and
aggregated facts) and answers business questions with cubes, rollups,
rankings, top-N selections and cumulative and moving aggregates.  Every job is
a DataFrame transformation that Catalyst plans and Spark runs in parallel.
"""

__version__ = "0.1.0"
