"""tillroll: retail sales analytics as Spark DataFrame jobs.

The package turns a retail star schema (a sales fact with customer, product,
store and date dimensions, plus the raw transaction feed it is loaded from)
into customer segments, cohort retention, product associations, revenue
trends, demand forecasts and inventory positions.

Layout:

- ``sources``   reading warehouse tables with declared schemas, CSV files,
                and writing marts as verified full refreshes.
- ``functions`` column expressions shared by the operators (rounding,
                calendar buckets, text clean-up, product-code rules).
- ``operators`` ``DataFrame -> DataFrame`` building blocks for each analysis.
- ``plans``     end-to-end jobs that read a warehouse folder, run the
                operators and, where the job loads a mart, write it.
- ``streaming`` Structured Streaming jobs over the raw transaction feed.
"""

__version__ = "0.1.0"
