"""Supply-chain analytics for a grocery distributor, on Apache Spark.

``functions``  column expressions (numbers, text, times, units, HTML, similarity)
``operators``  DataFrame transformations for cleaning, metrics and audits
``sources``    readers for raw inputs and the mart tables that jobs write
``plans``      end-to-end reports and batch jobs over a directory of source tables
``streaming``  Structured Streaming jobs that keep mart tables up to date
``models``     risk scorecards and the demand forecast
"""

__version__ = "0.1.0"
