"""Working folders: the session's checkpoint folder is used and every run gets its own."""

from reqlens.session import checkpoint_root, new_run_dir


def test_run_dirs_live_under_the_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first.startswith(root + "/job/") and second.startswith(root + "/job/")
    assert first != second


def test_an_explicit_root_wins(spark, scratch):
    assert new_run_dir(spark, "job", root=scratch).startswith(scratch.rstrip("/") + "/job/")
