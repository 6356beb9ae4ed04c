"""ledgerloop: fraud-scoring data work as Spark DataFrame, MLlib and Structured Streaming jobs.

Batches of mobile-money transactions are validated, landed and catalogued; their features are
profiled for drift; boosted-tree classifiers are trained, evaluated, registered and promoted; and
tables or streams of requests are scored with the model that was champion when they arrived.

Modules:

- ``functions``: column expressions shared by the operators (lenient parsing, grids, ids).
- ``sources``: reading the platform tables and writing landed batches, catalogs and documents.
- ``operators``: DataFrame-to-DataFrame operators, each optionally grouped by batch or model.
- ``plans``: named jobs that read a folder of tables and return one result DataFrame.
- ``streaming``: the same jobs over arriving data with checkpoints.
"""

__all__ = ["schema"]
