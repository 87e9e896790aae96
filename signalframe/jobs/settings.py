"""Persist the settings used to build a store's chunks, so that later jobs stay consistent with them."""

from dataclasses import asdict

from signalframe.operators.recordings import SignalSettings
from signalframe.sources.store import Change, Store

_PROPERTY = "signal_settings"
_WIDTH = "payload_values"
_CHUNK_SHAPE_SETTINGS = ("rate_hz", "window_sec", "horizon_sec", "signed")


def get_stored_settings(store: Store) -> SignalSettings:
    """Return the settings of the store's last load, or the defaults if none are recorded."""
    return SignalSettings(**store.properties.get(_PROPERTY, {}))


def resolve_load_settings(
    store: Store, requested: SignalSettings | None
) -> SignalSettings:
    """Return `requested`, falling back to the stored settings. Raises if it is incompatible with existing chunks."""
    stored = get_stored_settings(store)
    is_incompatible = requested and any(
        getattr(requested, name) != getattr(stored, name)
        for name in _CHUNK_SHAPE_SETTINGS
    )
    if (
        is_incompatible
        and _PROPERTY in store.properties
        and not store.read("data_chunks").isEmpty()
    ):
        raise ValueError(
            f"the stored chunks were made with {stored}; reset or relabel the store first"
        )
    return requested or stored


def record_settings(change: Change, settings: SignalSettings) -> None:
    change.properties[_PROPERTY] = asdict(settings)


def get_stored_width(store: Store) -> int | None:
    """Return the number of values per payload, or None if the store has no chunks or their widths differ."""
    return store.properties.get(_WIDTH)


def record_load(store: Store, change: Change, settings: SignalSettings) -> None:
    """Record a load's settings and the table's payload width after the load."""
    record_settings(change, settings)
    has_mixed_widths = (
        store.has_files("data_chunks")
        and get_stored_width(store) != settings.window_frames
    )
    change.properties[_WIDTH] = None if has_mixed_widths else settings.window_frames


def record_import(change: Change, n_values: int | None) -> None:
    """Record the payload width of imported chunks and clear the earlier load settings, which no longer apply."""
    change.properties.pop(_PROPERTY, None)
    change.properties[_WIDTH] = n_values
