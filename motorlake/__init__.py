"""motorlake: generate, load and analyse a car-workshop and parts-shop warehouse on Spark.

Sub-packages:

* ``functions`` -- column expressions: seeded samplers, synthetic identities, pricing rules.
* ``operators`` -- DataFrame operators: key assignment, fan-out, numbering, de-duplication.
* ``sources``   -- declared schemas, readers, writers, catalog tables and file layouts.
* ``plans``     -- table generators, load jobs, analytical queries, checks and audits.
* ``streaming`` -- incremental ingestion and running aggregates over appended files.
"""

from motorlake.config import GenConfig

__all__ = ["GenConfig"]
