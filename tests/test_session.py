"""Test the Spark session configuration."""

from starmart.session import DEFAULT_SPARK_SETTINGS, default_settings, get_session


def test_defaults_apply_only_to_unset_config_keys(spark):
    actual_conf = {key: spark.conf.get(key) for key in DEFAULT_SPARK_SETTINGS}
    assert actual_conf == DEFAULT_SPARK_SETTINGS | {
        "spark.sql.session.timeZone": "America/St_Johns"
    }
    assert {
        key: get_session().conf.get(key) for key in DEFAULT_SPARK_SETTINGS
    } == actual_conf


def test_default_settings_are_reverted_on_context_exit(spark):
    with default_settings(
        spark, {"starmart.trial": "on", "spark.sql.shuffle.partitions": "99"}
    ):
        assert (
            spark.conf.get("starmart.trial"),
            spark.conf.get("spark.sql.shuffle.partitions"),
        ) == ("on", "4")
    assert spark.conf.get("starmart.trial", None) is None
