"""pickwise: supervised feature selection on Spark DataFrames.

The library reads labelled numeric data in sparse, dense and index-list text
formats, computes class and feature statistics, greedily picks the features
that best explain the class label while skipping redundant ones, writes the
reduced data, and measures it with linear classifiers.

Layout:

* ``sources``   - parsers and writers for the raw text formats.
* ``functions`` - reusable column expressions (cell arrays, hashing, printing).
* ``operators`` - DataFrame-in, DataFrame-out building blocks.
* ``plans``     - end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
