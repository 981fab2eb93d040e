"""Default parameters of the jobs.

``REPORT_TIME`` is the ``now`` used when a job is run over the landed history without an
explicit time: the end of the run-history span of the landed tables, which keeps the
jobs' results reproducible. Callers pass their own ``now`` in production.
"""

import datetime as dt

REPORT_TIME = dt.datetime(2024, 4, 1, 0, 0, 0)
ACTOR = "svc_spark_loader"
LOOKBACK_DAYS = 1
MAX_RUNS = 999
MAX_PAGES = 500
