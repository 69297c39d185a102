"""Distributed jobs for building and assessing binary risk models with Spark.

The package turns a credit-default modelling workflow into DataFrame jobs:
ingest and validate account tables, split them in time order, encode
features from training rows only, train MLlib classifiers, score, compute
exact ranking and calibration metrics, decide promotion against a baseline
and keep a write-once registry of model versions as tables.

Modules:

* ``layout``     -- column roles and rules of the credit-default layout.
* ``workspace``  -- where jobs write (the cluster's checkpoint folder).
* ``tables``     -- loading the input tables from a folder.
* ``functions``  -- column expressions shared by the operators.
* ``operators``  -- DataFrame-to-DataFrame building blocks.
* ``sources``    -- ARFF parsing and snapshot readers and writers.
* ``plans``      -- named reports and jobs over a folder of tables.
* ``streaming``  -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
