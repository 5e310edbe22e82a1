"""Incremental, quality-checked retail sales analytics on Spark.

The library conforms raw sales, customer and product tables, parks sales whose
customer or product is missing and records when they resolve, merges only the
sales affected by changes inside per-source change windows, rebuilds lifetime
summaries, runs a declared data-quality suite, and advances its watermarks only
after every check passed.

Every operator is a plain function over DataFrames; time and prior state are
always arguments, so a run is reproducible and can be retried.
"""

__version__ = "0.1.0"
