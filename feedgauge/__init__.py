"""Spark jobs for social media post performance analytics.

The package is layered; each layer depends only on those listed before it.

* ``functions``: column expressions (hashtags, counts, dates).
* ``operators``: generic DataFrame algorithms (quantiles, ordering, neighbours, clustering).
* ``sources``: readers and writers for tables, pages, CSV files and databases.
* ``plans``: batch jobs and analyses over posts.
* ``streaming``: streaming counterparts of the batch jobs.
* ``queries``: every job exposed as a function of a SparkSession and an input table directory.
* ``llm``: optional text corpus preprocessing for language model training.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
