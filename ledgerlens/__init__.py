"""ledgerlens: portfolio analytics for customer and account books on Spark.

The package turns flat account extract lines into a star schema (staged book,
customer and account dimensions, account fact, account metrics), checks the
models against a declarative rule suite, and computes segment KPIs, net flows,
weighted interest rates, leverage quartiles, balance deciles, top-holder shares,
Lorenz curves and Gini coefficients. Every measure is a DataFrame job that stays
exact on a cluster: ordering statistics use a bucketed distributed rank instead
of a single-partition window.

Sub-packages:

* ``sources``   -- raw schema, table scans, CSV round trips, publishing, landing
* ``functions`` -- column-expression helpers (safe ratios, labels, formatting, parsing)
* ``operators`` -- relational building blocks (ranking, concentration, segments, checks)
* ``plans``     -- the modelled layer and the jobs built from the operators
* ``streaming`` -- Structured Streaming forms of the request-log jobs

Functions that run inside Spark tasks travel with the job, so the workers need no
copy of the package on their path.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__version__ = "0.1.0"
