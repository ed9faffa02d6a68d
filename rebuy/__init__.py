"""rebuy: repeat-purchase analytics on Spark.

The package turns landed order lines into a clean transaction table, labels
every order by whether the customer buys again within a horizon, builds the
model features, profiles and audits the data, evaluates stored model scores
and tunes tree-ensemble classifiers with Spark ML.

Subpackages:

* ``sources``    -- declared schemas and readers for the landing data.
* ``functions``  -- column expressions (cleaning, calendar, parsing).
* ``operators``  -- DataFrame -> DataFrame building blocks.
* ``models``     -- Spark ML training, tuning, selection and scoring.
* ``streaming``  -- incremental and streaming maintenance of the tables.
* ``plans``      -- end-to-end jobs and the named queries.
"""

__version__ = "0.1.0"
