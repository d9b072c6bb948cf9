"""Model versioning and tracking of the active version in a model store.

A version is a directory holding a model and its metrics, and is immutable once complete. It is
activated by creating one numbered entry in ``_in_use``. Activation is atomic, so an interrupted job
always leaves a complete model active, and running scoring jobs can still read their files.
"""

from __future__ import annotations

from offblock.sources.tables import Store

_VERSIONS_DIR = "versions"
_ACTIVE_VERSION_POINTER = "_in_use"


def create_version(store: Store) -> Store:
    return Store(store.spark, (store.root / _VERSIONS_DIR).new_folder("model"))


def activate_version(store: Store, version: Store) -> None:
    """Activate ``version`` for scoring. Pass an earlier version to roll back."""
    pointer_dir = store.root / _ACTIVE_VERSION_POINTER
    (
        pointer_dir / f"{len(pointer_dir.children()):08}.{version.root.name}"
    ).create_folder()


def get_active_version(store: Store) -> Store:
    """Return the most recently activated version, or ``store`` itself if there is none."""
    entries = (store.root / _ACTIVE_VERSION_POINTER).children()
    if not entries:
        return store
    return Store(
        store.spark, store.root / _VERSIONS_DIR / entries[-1].name.partition(".")[2]
    )
