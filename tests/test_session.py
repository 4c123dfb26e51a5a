"""Session helpers: the checkpoint folder comes from the session, never a guess."""

from __future__ import annotations

from tillroll.session import DEFAULT_CONF, checkpoint_dir


def test_checkpoint_folder_is_the_sessions(spark):
    configured = spark.conf.get("spark.checkpoint.dir", None)
    got = checkpoint_dir(spark, fallback="/unused")
    if configured:
        assert got == configured
    else:
        assert got == spark.sparkContext.getCheckpointDir()
    assert spark.sparkContext.getCheckpointDir() is not None


def test_defaults_keep_the_ui_off_and_adaptive_execution_on():
    assert DEFAULT_CONF["spark.ui.enabled"] == "false"
    assert DEFAULT_CONF["spark.sql.adaptive.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert DEFAULT_CONF["spark.sql.session.timeZone"] == "UTC"
