"""DataFrame operators the layer jobs are composed of."""

from cauce.operators.merge import collapse_copies, upsert
from cauce.operators.transforms import enrich, first_event, fits_broadcast, rename, status_matches
from cauce.operators.versions import latest_per_key, version_starts

__all__ = [
    "collapse_copies", "enrich", "first_event", "fits_broadcast", "latest_per_key", "rename",
    "status_matches", "upsert", "version_starts",
]
