"""Lease-based coordination that lets a long batch job commit alongside a stream that commits every few seconds.

A batch job acquires a lease, and streams defer their loads while any lease is active. Leases only prevent
starvation: ``Warehouse.load`` still decides whether a load can be published. If a job crashes, its lease is no
longer renewed and expires.
"""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress
from functools import wraps
from threading import Event, Thread

from riskmart.sources.files import ScratchFolder
from riskmart.sources.warehouse import WriteConflictError, Warehouse

_LEASE_FOLDER = "_turns"
_LEASE_SECONDS = 120
_MAX_ATTEMPTS = 3


def takes_turn[**Arguments, Result](
    job: Callable[Arguments, Result],
) -> Callable[Arguments, Result]:
    """Decorate a job to run under a lease and retry on write conflicts. Its first argument must be the warehouse."""

    @wraps(job)
    def wrapper(warehouse: Warehouse, *args, **kwargs):
        with lease(warehouse):
            for _ in range(_MAX_ATTEMPTS - 1):
                with suppress(WriteConflictError):
                    return job(warehouse, *args, **kwargs)
            return job(warehouse, *args, **kwargs)

    return wrapper


def job_is_running(warehouse: Warehouse) -> bool:
    return any(
        int(expires_at) > time.time()
        for expires_at in (warehouse.folder / _LEASE_FOLDER).names("*/*")
    )


@contextmanager
def lease(warehouse: Warehouse) -> Iterator[None]:
    """Hold a lease that pauses streaming loads. Each renewal creates a folder named after its expiry timestamp."""
    lease_folder = ScratchFolder(warehouse.folder / _LEASE_FOLDER)
    stop_event = Event()

    def renew_lease() -> None:
        (lease_folder / str(int(time.time()) + _LEASE_SECONDS)).make_folder()

    def run_heartbeat() -> None:
        while not stop_event.wait(_LEASE_SECONDS / 3):
            renew_lease()

    renew_lease()
    heartbeat_thread = Thread(target=run_heartbeat, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lease_folder.remove()
