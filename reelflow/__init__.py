"""reelflow: ratings analytics, collaborative filtering and link crawling on Spark.

Every public function takes and returns Spark DataFrames (or writes tables);
the work runs on executors, never on the Spark driver.

Subpackages
-----------
sources    declared schemas, Parquet and CSV readers, table writers
functions  column expressions shared by the operators (validation, URLs, genres)
operators  the building blocks: exploration, cleaning, model, recommendation,
           link extraction and crawling
plans      whole jobs that chain operators and publish their tables
streaming  Structured Streaming versions of the ingest, stats, serving and crawl jobs
"""

__version__ = "0.1.0"
