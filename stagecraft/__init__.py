"""stagecraft: load, reshape, version and audit tables with PySpark.

The package is a set of functions over DataFrames and Columns:

- ``sources``: read staged text, CSV and Parquet files with per-row lineage
  (file name, record number, load time), list staged files, infer schemas.
- ``operators``: relational building blocks the jobs share - exact numbering
  within files and across a whole table, rule-based updates and deletes,
  snapshot diffs, versioned (valid-from / valid-to) histories rebuilt from
  change logs, connected components, JSON flattening, star select.
- ``functions``: column expressions for dates, business days and numbers,
  and the scalar SQL / Python UDFs.
- ``plans``: the end-to-end jobs, one module per data domain.
- ``streaming``: Structured Streaming jobs that consume change logs and new
  files exactly once across restarts.
"""

__all__ = ["session"]
