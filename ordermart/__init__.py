"""ordermart: shop analytics and model-change impact analysis as Spark DataFrame jobs.

The package turns raw customer, order and payment extracts into staged views,
order and customer marts, daily and status summaries and public interfaces,
checks them for duplicate and missing keys, and analyses changes to SQL model
files against a catalog and its lineage graph.

Layout:

* ``sources``   -- table readers with declared schemas, CSV seeds, table and view sinks
* ``functions`` -- column expressions shared by operators (money, text, diffs, JSON)
* ``operators`` -- DataFrame-to-DataFrame transformations, one per model or report
* ``plans``     -- whole jobs over a folder of tables (build, deploy, change report)
* ``streaming`` -- Structured Streaming versions of the incremental jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
