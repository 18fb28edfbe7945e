"""Settings sized to the input."""

from leitura.config import PARTITION_BYTES, scale_settings


def test_small_input_keeps_two_tasks_per_core():
    assert scale_settings(10_000, 8)["spark.sql.shuffle.partitions"] == "16"


def test_large_input_scales_partitions():
    s = scale_settings(100 * 1024**4, 8000)
    parts = int(s["spark.sql.shuffle.partitions"])
    assert parts * PARTITION_BYTES >= 3 * 100 * 1024**4
    assert s["spark.sql.adaptive.enabled"] == "true"
