"""Detect which partitions of a source table have changed since a target was built from it.

Spark gives every output file a unique name, so a digest of a partition's file names changes
whenever its rows may have changed. The target table stores these digests in its metadata
(`Table.note`).
"""

import hashlib
from itertools import groupby

from fuelmart.sources.tables import Table

SOURCE_DIGESTS_KEY = "made_from"


def compute_partition_digests(source: Table) -> dict[str, str]:
    """Return a digest of each partition's file names, keyed by partition value."""
    partition_files = sorted(
        uri.rsplit("/", 2)[1:] for uri in source.read().inputFiles()
    )
    return {
        partition_dir.partition("=")[2]: hashlib.sha256(
            str(list(files)).encode()
        ).hexdigest()[:16]
        for partition_dir, files in groupby(
            partition_files, lambda path_parts: path_parts[0]
        )
    }


def find_changed_partitions(digests: dict[str, str], target: Table) -> list[str]:
    """Return the source partitions added, removed or modified since `target` was built."""
    stored_digests = target.note().get(SOURCE_DIGESTS_KEY, {})
    return sorted(
        {partition for partition, _ in digests.items() ^ stored_digests.items()}
    )
