"""Session settings sized to the input, for whoever builds the session.

The jobs never change session settings themselves. These are suggestions
for the student-sized shuffle (the top-1 per student and year), which is the
only one that grows with the data.
"""

from __future__ import annotations

import math

# Target bytes per shuffle partition and per input split: small enough to
# sort in executor memory without heavy spilling, large enough to keep task
# overhead low.
PARTITION_BYTES = 256 * 1024 * 1024

# Rows expand when decoded from compressed Parquet into shuffle rows.
SHUFFLE_EXPANSION = 3.0


def scale_settings(input_bytes: int, total_cores: int) -> dict[str, str]:
    """Spark settings for an input of ``input_bytes`` (compressed Parquet)
    on ``total_cores`` executor cores.

    The initial shuffle partition count covers the expanded student rows at
    ``PARTITION_BYTES`` each (at least two tasks per core); adaptive
    execution then coalesces small partitions and splits skewed join
    partitions at run time.
    """
    shuffle_bytes = max(1, int(input_bytes * SHUFFLE_EXPANSION))
    partitions = max(2 * total_cores, math.ceil(shuffle_bytes / PARTITION_BYTES))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
    }
