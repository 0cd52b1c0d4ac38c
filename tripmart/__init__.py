"""tripmart: taxi trip analytics on Spark.

Monthly trip files for yellow, green and for-hire (FHV) services are landed in a
lake, conformed to declared schemas, loaded into day-partitioned tables, cleaned
and de-duplicated, joined to pickup and dropoff zones, and summarised into a trip
fact table and a monthly revenue mart with exact decimal totals and
data-quality checks.  Every step is a DataFrame -> DataFrame function built on
Spark's own operators, so Catalyst plans and runs the work.
"""

__version__ = "0.1.0"
