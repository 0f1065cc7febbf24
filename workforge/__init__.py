"""workforge: Spark-native building blocks for turning raw HR file extracts into trusted tables.

The package is organised by role:

* ``workforge.sources``   -- extract discovery, CSV record parsing, file contracts, landing, seeds, tables.
* ``workforge.functions`` -- Column-level helpers (surrogate keys, NULL tokens, salary bands, tenure).
* ``workforge.operators`` -- generic DataFrame operators: last-write-wins, incremental upsert,
  type-2 history, data-quality checks and suites.
* ``workforge.plans``     -- the workforce pipeline composed from those operators.
* ``workforge.jobs``      -- the per-delivery batch job that stores every table after each run.
* ``workforge.streaming`` -- Structured Streaming jobs that fold extracts in as they land.
"""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())

__all__ = ["__version__"]
__version__ = "0.1.0"
