"""Kept folders are fixed per source and live under the checkpoint folder."""

import os

from starloom.session import ensure_checkpoint_dir, path_exists, stable_path, touch


def test_stable_paths_are_fixed_per_source_and_under_the_checkpoint_folder(spark):
    base = ensure_checkpoint_dir(spark)
    a1, a2 = stable_path(spark, "fact", "/data/a"), stable_path(spark, "fact", "/data/a")
    b = stable_path(spark, "fact", "/data/b")
    assert a1 == a2 and a1 != b and a1.startswith(base)
    assert stable_path(spark, "dims", "/data/a") != a1


def test_markers_on_the_cluster_file_system(spark, tmp_path):
    marker = os.path.join(str(tmp_path), "ready")
    assert not path_exists(spark, marker)
    touch(spark, marker)
    assert path_exists(spark, marker)
