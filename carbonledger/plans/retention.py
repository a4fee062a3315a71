"""Removing stored versions that nothing needs any more.

The newest complete version of a table is the table. Older ones may still be in use: the record of
the last build names the batches of its state, that of the stored allocation its
batches, staged bill and lookup, and that of the bill's history its batches. The age of a version therefore says nothing; what no
current record names can go.

Run it between loads, as a build that is running has written versions that no record names yet.
Builds remove their scratch tables themselves when they end.
"""

from __future__ import annotations

from carbonledger.plans.bill_history import last_history
from carbonledger.plans.build import last_record
from carbonledger.plans.file_allocation import last_allocation
from carbonledger.sources import Warehouse
from carbonledger.sources.sinks import remove_written


def needed_versions(wh: Warehouse) -> set[str]:
    """The current version of every table, and all that the current records name."""
    needed = {wh.location(name) for name in wh.tables() if wh.exists(name)}
    if build := last_record(wh):
        needed |= {build.inputs, *build.state, *build.marts.values()}
    if allocation := last_allocation(wh):
        needed |= {allocation.inputs, allocation.bills, allocation.lookup, *allocation.batches}
    if history := last_history(wh):
        needed |= set(history.batches)
    return needed


def unneeded_versions(wh: Warehouse) -> list[str]:
    """Folders that no reader and no later refresh needs, those of stopped writes included."""
    needed = needed_versions(wh)
    return [path for versions in wh.tables().values() for path in versions if path not in needed]


def clean_up(wh: Warehouse) -> list[str]:
    """Remove the unneeded versions that this process wrote; the folders of the others.

    What other processes wrote is left to the storage's own tools. A stopped clean-up can be
    run again: it removes old versions only, and each loses its mark of completeness first.
    """
    return [path for path in unneeded_versions(wh) if not remove_written(wh.spark, path)]
