"""docweave: turn normalized catalogue tables into nested, searchable documents with Spark.

Subpackages:

- ``sources``: fixed-schema readers for the catalogue tables and the JSON dump format.
- ``functions``: column expressions (ids, timestamps as text, e-mail, search terms, analyzer).
- ``operators``: DataFrame-to-DataFrame operators (documents, changes, listing, quality,
  edits, text search, collection merges).
- ``plans``: multi-step batch jobs (initial load, cursor-driven sync) and the keyed
  collection store they write to; ``plans.catalogue`` wires every job to a table folder.
- ``streaming``: Structured Streaming jobs that keep a collection current from change feeds.
"""

__all__ = ["session"]
