"""clientlens: customer cleansing, enrichment and affluence scoring on Spark.

The library is a set of lazy DataFrame transforms built from Spark's own
expressions, joins, aggregates and windows. Job functions in ``clientlens.plans``
read a folder of tables and return the DataFrame a job produces; the
``clientlens.cli`` module runs the writing jobs from the command line.
"""

__version__ = "0.1.0"
