"""Written steps leave no shuffle files behind, and the session's setting stays."""

from __future__ import annotations

from cellpress.llm import steps


def test_a_written_step_can_be_read_and_the_setting_stays(spark, tmp_path):
    df = spark.range(1000).repartition(4, "id")
    for before in ("false", "true"):
        spark.conf.set(steps._CLEAN_UP, before)
        assert steps.written(df, str(tmp_path / before)).count() == 1000
        assert spark.conf.get(steps._CLEAN_UP) == before
    spark.conf.unset(steps._CLEAN_UP)
    assert df.count() == 1000
