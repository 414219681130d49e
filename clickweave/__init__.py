"""clickweave: clickstream and event analytics as composable Spark DataFrame functions.

Modules:

* ``sources``   -- typed readers for click, measurement, score, mark and action tables,
                   text and CSV landings, batch or streaming.
* ``functions`` -- column expressions: event time, tokenising, record rendering, maps.
* ``operators`` -- DataFrame -> DataFrame operators: aggregates, time and count windows,
                   ranking, changelogs, watermark audits, joins, pattern detection, keyed state.
* ``plans``     -- plan-shaping helpers: range-bucketed prefix scans that split hot keys,
                   size-checked broadcasts, lineage cuts into the checkpoint folder.
* ``streaming`` -- Structured Streaming runners and stateful processors.
* ``sinks``     -- writers for relational, search and key-value stores and buffered delivery.
* ``jobs``      -- named jobs that bind the tables of a data folder to the operators.
"""

__version__ = "0.1.0"
