"""Session helpers: scratch folders under the checkpoint root and shipping the package."""

import os

from tabulon import session


def test_scratch_paths_are_new_and_under_the_checkpoint_root(spark):
    root = session.checkpoint_root(spark)
    a, b = session.scratch_path(spark, "job"), session.scratch_path(spark, "job")
    assert a != b and a.startswith(root + "/job-") and b.startswith(root + "/job-")


def test_package_is_shipped_once(spark):
    session.ship_package(spark)
    session.ship_package(spark)
    root = session.checkpoint_root(spark)
    local = root[len("file:"):] if root.startswith("file:") else root
    shipped = [d for d in os.listdir(local) if d.startswith("code-")]
    assert len(shipped) == 1
    assert os.path.exists(os.path.join(local, shipped[0], "tabulon.zip"))


def test_write_bytes_creates_parent_folders(tmp_path):
    target = tmp_path / "a" / "b" / "c.txt"
    session.write_bytes(str(target), b"made up")
    assert target.read_bytes() == b"made up"
