"""Working folders come from the session's checkpoint setting, with a local fallback."""

import os

import tillroll.session as session


def test_checkpoint_root_uses_the_setting(spark):
    root = session.checkpoint_root(spark)
    assert root == spark.conf.get(session.CHECKPOINT_DIR_KEY).rstrip("/")
    a, b = session.run_folder(spark, "job"), session.run_folder(spark, "job")
    assert a != b and a.startswith(root + "/tillroll/job-")


def test_local_fallback_is_created_once(spark, monkeypatch):
    # a setting name that is never set stands in for a session without a checkpoint folder
    monkeypatch.setattr(session, "CHECKPOINT_DIR_KEY", "spark.tillroll.test.absent.dir")
    monkeypatch.setattr(session, "_fallback_roots", {})
    first = session.checkpoint_root(spark)
    assert os.path.isdir(first) and session.checkpoint_root(spark) == first


def test_view_is_read_without_writing(spark):
    from tillroll.sources.tables import materialize_view

    materialize_view(spark.range(3), "three_rows")
    assert spark.sql("SELECT sum(id) FROM three_rows").first()[0] == 3
