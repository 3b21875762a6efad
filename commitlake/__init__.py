"""A warehouse of source-repository activity on Spark: ingestion, audits, analytics and streaming."""

import sys

from pyspark import cloudpickle

from commitlake.session import build_session, configure
from commitlake.sources.tables import open_tables
from commitlake.sources.warehouse import Warehouse

__all__ = ["Warehouse", "build_session", "configure", "open_tables"]

# Pickle this package's functions by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
