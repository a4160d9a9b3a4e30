"""Customer and review analytics for an online shop, on Apache Spark.

``functions``  column expressions: text labels, summaries, money, dates, deterministic sampling
``sources``    input readers and table storage
``operators``  DataFrame transformations
``models``     batched calls to text-generation models
``learning``   models trained on the shop's own data
``plans``      batch jobs that build and maintain tables
``streaming``  streaming jobs that update those tables as data arrives
``queries``    predefined queries that run all of the above on a directory of Parquet tables
"""

__version__ = "0.1.0"
