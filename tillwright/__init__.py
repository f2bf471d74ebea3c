"""tillwright: a PySpark analytics engine for retail point-of-sale data.

Register scans, item changes and inventory ledgers land as tables or streams;
the library resolves voids and redeliveries, joins scans to store, item and
category dimensions, builds the silver sales layer, produces sales reports,
replays the store inventory rules, and offers configurable column transforms,
sampling and data-quality checks.  Every operator is a function from
DataFrames to DataFrames so that batch and streaming share one code path.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
