"""cauce: a PySpark pipeline that refines daily extracts of an affiliation / sales
database into typed (bronze), cleaned (silver) and reporting (gold) tables.

Subpackages:

* ``functions`` - column expressions (strict date parsing, status cleaning, names,
  contact and price validation).
* ``operators`` - DataFrame operators: projections, status filters, size-checked
  lookups, latest-version collapse, keyed upsert with schema evolution, version
  history, connected components.
* ``sources`` - staging batches (Avro) and their last-write log, JDBC extraction,
  CSV seeds, layer storage.
* ``plans`` - the ten table specs and the bronze / silver / gold jobs, the daily
  refresh, audits and reports over the layers.
* ``streaming`` - file-stream ingestion of staged extracts with per-micro-batch upserts.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
