"""Incremental ingestion, cleaning, validation and reporting of taxi trips on Apache Spark."""

from tripmill.plans.run import RunRequest, Sources, run
from tripmill.warehouse.catalog import Warehouse
from tripmill.windows import TimeWindow

__all__ = ["RunRequest", "Sources", "TimeWindow", "Warehouse", "run"]
