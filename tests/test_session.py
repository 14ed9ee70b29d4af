import os

import pytest

from gustline.session import new_run_folder, shared_root


def test_local_session_without_settings_gets_one_folder(spark):
    first = shared_root(spark)
    assert first and shared_root(spark) == first
    assert os.path.basename(new_run_folder(spark, "job")).startswith("job-")


def test_cluster_session_must_name_a_shared_folder():
    class Context:
        master = "spark://cluster:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

        class conf:
            @staticmethod
            def get(key, default=None):
                return default

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(Session())
