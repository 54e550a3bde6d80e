"""Natural-key rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import SENTINELS, sentinel_clean


def canonical_key(universal_id: Column | str, local_id: Column | str, sentinels=SENTINELS) -> Column:
    """The trimmed universal work id unless it is NULL or a placeholder, else the raw local id.
    Local ids that share a valid universal id therefore share a key."""
    local = F.col(local_id) if isinstance(local_id, str) else local_id
    return F.coalesce(sentinel_clean(universal_id, sentinels), local)
