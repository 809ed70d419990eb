"""Commit protocol for moving a staged write into a table.

Spark's built-in overwrite deletes the old files before the new ones are in place, so a crash
mid-write can lose data. Instead, each write passes through three hidden directories in the table:

    _staging/<name>   being written and validated; the table is unchanged
    _pending          commit in progress; the next writer can complete it if interrupted
    _history/<id>     committed; holds the write's receipt and the files it replaced

An *entry* is a file or partition directory, identified by its table-relative path. Nothing is ever
deleted. The protocol requires atomic renames and a single writer application per table at a time,
though multiple threads in that application may append.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from threading import RLock
from uuid import uuid4

from orelake.functions.times import utc_now
from orelake.sources.location import Location

NEW_FILES_DIR = "new"
RECEIPT = "receipt"
_OLD_FILES_DIR = "old"
_MANIFEST_FILE = "write.json"
_SORTABLE_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"

# Each rename is a round trip to the file system, so large writes run them in parallel.
_MOVES_PER_THREAD = 64
_MAX_THREADS = 32

_table_locks: dict[str, RLock] = {}


def new_staging_location(table: Location) -> Location:
    """Return a unique, timestamp-prefixed staging location for one write."""
    return (
        table / "_staging" / f"{utc_now():{_SORTABLE_TIME_FORMAT}}-{uuid4().hex[:12]}"
    )


def is_write_committed(table: Location, write_id: str) -> bool:
    """Return whether a write with this ID has been committed to the table."""
    return (table / "_history" / write_id).exists()


def commit(
    table: Location, staging_dir: Location, write_id: str, to_replace: Iterable[str]
) -> None:
    """Commit a staged write, replacing the table entries listed in `to_replace`."""
    pending_dir = table / "_pending"
    manifest = {
        "id": write_id,
        "accepted_at": utc_now().isoformat(),
        "replaces": sorted(to_replace),
    }
    (staging_dir / _MANIFEST_FILE).write_text(json.dumps(manifest))
    with get_table_lock(table):
        if pending_dir.exists():
            raise RuntimeError(f"Another job is writing to {table.path}")
        staging_dir.move_to(pending_dir)
        finish(table)


def finish(table: Location) -> None:
    """Complete the pending commit, if any. Safe to retry after any interruption."""
    pending_dir = table / "_pending"
    old_dir = pending_dir / _OLD_FILES_DIR
    new_dir = pending_dir / NEW_FILES_DIR
    with get_table_lock(table):
        if not pending_dir.exists():
            return
        to_replace = _get_pending_replacements(pending_dir)
        for folder in {entry.rpartition("/")[0] for entry in to_replace}:
            (old_dir / folder).make_folder()
        _move_entries(to_replace, table, old_dir)
        new_entries = new_dir.names()
        existing_dirs = {name for name in new_entries if (table / name).exists()}
        _move_entries(
            _list_entries(new_dir, existing_dirs) if existing_dirs else new_entries,
            new_dir,
            table,
        )
        (table / "_history").make_folder()
        pending_dir.move_to(table / "_history" / _read_manifest(pending_dir)["id"])


def get_pending_commit_entries(table: Location) -> list[tuple[Location, set[str]]]:
    """Return the (root, entries) pairs that make up the table mid-commit, or [] otherwise."""
    pending_dir = table / "_pending"
    if not pending_dir.exists():
        return []
    to_replace = _get_pending_replacements(pending_dir)
    new_dir = pending_dir / NEW_FILES_DIR
    retained = (
        _list_entries(table, file_by_file=_get_parent_folders(to_replace)) - to_replace
    )
    return [(table, retained), (new_dir, new_dir.names())]


def receipts(table: Location) -> Location:
    """Return a glob pattern matching the receipt directories of committed writes."""
    return table / "_history" / "*" / RECEIPT


def list_replaced_folders(table: Location, cutoff: datetime) -> list[str]:
    """List directories of files that were replaced before `cutoff` and are no longer read."""
    commit_dirs = (
        table / "_history" / name for name in sorted((table / "_history").names())
    )
    return [
        (commit_dir / _OLD_FILES_DIR).path
        for commit_dir in commit_dirs
        if (commit_dir / _OLD_FILES_DIR).exists()
        and datetime.fromisoformat(_read_manifest(commit_dir)["accepted_at"]) < cutoff
    ]


def list_abandoned_writes(table: Location, cutoff: datetime) -> list[str]:
    """List staging directories of rejected or interrupted writes that started before `cutoff`."""
    staging_root = table / "_staging"
    cutoff_prefix = format(cutoff, _SORTABLE_TIME_FORMAT)
    return [
        (staging_root / name).path
        for name in sorted(staging_root.names())
        if name < cutoff_prefix
    ]


def hand_over_unused(table: Location, target: Location) -> None:
    """Move all replaced and abandoned files from the table directory to `target`."""
    history_root = table / "_history"
    staging_root = table / "_staging"
    old_dirs = [history_root / name / _OLD_FILES_DIR for name in history_root.names()]
    for folder in [
        *filter(Location.exists, old_dirs),
        *(staging_root / name for name in staging_root.names()),
    ]:
        target.make_folder()
        folder.move_to(target / uuid4().hex)


def get_table_lock(table: Location) -> RLock:
    """Return the lock that serializes commits to `table` across this application's threads."""
    return _table_locks.setdefault(table.path, RLock())


def _read_manifest(commit_dir: Location) -> dict:
    return json.loads((commit_dir / _MANIFEST_FILE).read_text())


def _get_parent_folders(entries: Iterable[str]) -> set[str]:
    return {entry.partition("/")[0] for entry in entries if "/" in entry}


def _list_files(root: Location, folder: str) -> set[str]:
    return {f"{folder}/{name}" for name in (root / folder).names()}


def _list_entries(root: Location, file_by_file: set[str]) -> set[str]:
    """List the entries in `root`, expanding each directory in `file_by_file` into its files."""
    names = root.names()
    return (names - file_by_file).union(
        *(_list_files(root, name) for name in names & file_by_file)
    )


def _get_pending_replacements(pending_dir: Location) -> set[str]:
    to_replace = set(_read_manifest(pending_dir)["replaces"])
    return to_replace - _list_entries(
        pending_dir / _OLD_FILES_DIR, file_by_file=_get_parent_folders(to_replace)
    )


def _move_entries(entries: Collection[str], source: Location, target: Location) -> None:
    with ThreadPoolExecutor(
        min(len(entries) // _MOVES_PER_THREAD + 1, _MAX_THREADS)
    ) as pool:
        list(pool.map(lambda entry: (source / entry).move_to(target / entry), entries))
