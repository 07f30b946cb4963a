"""Test that staging restores the Spark session configuration."""

from fevercast.llm import staging


def test_overlapping_stages_restore_config_when_exited_out_of_order(spark):
    original_value = spark.conf.get(staging._SHUFFLE_CLEANUP_CONF)
    first = staging._shuffle_cleanup_enabled(spark)
    second = staging._shuffle_cleanup_enabled(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(staging._SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(staging._SHUFFLE_CLEANUP_CONF) == original_value == "false"
