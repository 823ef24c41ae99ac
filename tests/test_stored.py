"""Jobs that write tables: the table holds the job's rows, also after a second run into the same folder."""

import pytest

from kpiwatch.plans import alerting, analysis, events, geo, quality, stored, towers
from kpiwatch.sources.tables import written
from oracle import assert_same, data_dir, duck


@pytest.mark.parametrize(("job", "sql"), [
    (stored.clean_readings, quality.CLEAN_READINGS_SQL),
    (stored.ensemble_scores, alerting.ENSEMBLE_SCORE_SQL),
    (stored.alerts, alerting.ALERTS_SQL),
    (stored.zones, geo.ZONE_IMPACT_SQL),
    (stored.home_towers, towers.CLEAN_TOWERS_SQL),
    (stored.model_metrics, analysis.COMPARE_MODELS_SQL),
    (stored.alert_log, events.ALERT_LOG_SQL),
    (stored.delivered_alerts, events.ALERT_ROUTES_SQL),
], ids=lambda x: getattr(x, "__name__", ""))
def test_second_run_leaves_the_same_table(spark, tmp_path, job, sql):
    base = data_dir("sf0.001")
    job(spark, base, str(tmp_path))
    assert_same(job(spark, base, str(tmp_path)), duck(base), sql, ignore=("published_at",))


def test_written_table_leaves_no_shuffle_files(spark):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle")}

    before = shuffled()
    table = written(spark.range(1000).repartition(4, "id"), "numbers")
    assert not shuffled() - before
    assert table.count() == 1000
