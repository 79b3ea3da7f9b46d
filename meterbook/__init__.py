"""meterbook: API usage and billing ledgers on Spark.

Landed usage exports (bare CSV files and ZIP archives) are parsed, normalised,
validated and merged last-write-wins into two Parquet ledgers: money spent
(``usage_cost``) and quantities used (``usage_amount``). Reports, listings and
a one-row dashboard are plain DataFrame functions over those ledgers.

Subpackages:

* ``functions``  -- Column expressions (lenient numbers, date shape, CSV fields)
* ``sources``    -- tables, landed-file routing, CSV and ZIP readers, balances
* ``operators``  -- filters, normalisation, validation, merges, reports, listings
* ``plans``      -- end-to-end jobs over a folder of tables, with reference SQL
* ``streaming``  -- continuous import of landed files
"""

__all__ = ["schema"]
