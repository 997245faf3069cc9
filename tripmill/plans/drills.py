"""Fault injection for recovery testing: simulate a crash at a chosen point in a write."""

from collections.abc import Callable

from tripmill.warehouse.catalog import Warehouse
from tripmill.warehouse.spec import TableSpec


class _InjectedFailure(Exception):
    """Raised to abort the job at the injection point."""


def run_until(
    warehouse: Warehouse,
    job: Callable[[Warehouse], object],
    spec: TableSpec,
    event: str,
) -> bool:
    """Run `job` on the reopened warehouse, aborting when a write to `spec` emits `event`. Return True if aborted."""

    def inject_failure(table_name: str, write_event: str) -> None:
        if (table_name, write_event) == (spec.name, event):
            raise _InjectedFailure

    try:
        job(warehouse.reopened(on_write=inject_failure))
    except _InjectedFailure:
        return True
    return False
