"""custlake: a Spark-native customer lakehouse.

Loads landed customer update files into partitioned Bronze and Silver tables,
checks their quality record by record, keeps a current customer state from
change events, and answers summary questions, all as DataFrame jobs.
"""

__version__ = "0.1.0"
