"""pesaflow: mobile-wallet monitoring analytics on Apache Spark.

Provider feeds arrive in different layouts. pesaflow reads them into one
provider-tagged model and computes the market dashboard, product and type
reports, transaction search, the operation catalogue, CSV exports, load checks
and batch upkeep of the staff tables, all as DataFrame-to-DataFrame functions
built from native Spark expressions.
"""

__version__ = "0.1.0"
