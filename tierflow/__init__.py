"""tierflow: incremental, layered warehouse loads on Apache Spark.

Changed and deleted rows are extracted per tenant and control window into a
bronze staging layer, enriched and kept as type-2 history in a silver
dimension, with restartable windows and queryable statistics, errors and logs.
Every operator is a DataFrame transformation; only ``sources``, ``sinks``, ``plans`` and
``streaming`` touch storage.
"""

__version__ = "0.1.0"
