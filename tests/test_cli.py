import os

import pytest

from gustline.__main__ import main, resolve


def test_runs_a_report_by_name(spark, sf0001, tmp_path):
    out = str(tmp_path / "daily")
    main(["plans.observations.daily_city_averages", sf0001, out])
    assert os.path.exists(os.path.join(out, "_SUCCESS"))
    assert spark.read.parquet(out).count() > 0


def test_rejects_unknown_names():
    with pytest.raises(SystemExit):
        resolve("plans.observations.no_such_report")
    with pytest.raises(SystemExit):
        resolve("nodots")
