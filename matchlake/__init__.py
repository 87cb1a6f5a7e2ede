"""matchlake: match-forecasting analytics on Spark.

Turns a long table of quoted odds and a table of fixtures into odds and form
features, labels, splits, trained forecasters and ranked-probability scores.
Every relational step is a function from DataFrame to DataFrame; the
``plans`` package wires them to tables on disk.
"""

__version__ = "0.1.0"
