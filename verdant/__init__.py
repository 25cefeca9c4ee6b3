"""verdant: daily ETL and star-schema analytics for an eco-shop and green-challenge app, on Spark.

The package turns the app's operational tables and application logs into landed daily
change files, month-partitioned warehouse tables and two fact tables, and runs the
dashboards and data-quality reports on top of them.  Every job is a DataFrame plan;
I/O sits at the edges and every path is an argument.
"""

__version__ = "0.1.0"
