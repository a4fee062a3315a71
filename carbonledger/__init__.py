"""Cloud carbon accounting on Spark.

The package turns three raw inputs -- a provider's per-SKU CO2 bill, the
platform's per-project usage shares and a hand-kept region lookup -- into
allocated per-usage emissions and three marts (project footprint, regional
intensity, growth forecast), plus data-quality checks and analyses.

Layout:

* ``functions`` -- column expressions (exact sums, rounding, region cleaning).
* ``sources``   -- declared schemas, readers, ingestion and table sinks.
* ``operators`` -- DataFrame -> DataFrame steps: staging, allocation, marts,
  ranking, checks and analyses.
* ``plans``     -- jobs that read the raw tables from a folder and run a step,
  the full build and the incremental refresh.
* ``streaming`` -- Structured Streaming versions of ingestion and allocation.
"""

from carbonledger.config import Parameters

__all__ = ["Parameters"]
