"""Where jobs keep their files."""

from feedstats.session import checkpoint_root, run_folder


def test_run_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_folder(spark, "job"), run_folder(spark, "job")
    assert a != b
    assert a.startswith(root.replace("file:", "")) and b.startswith(root.replace("file:", ""))
    assert spark.sparkContext.getCheckpointDir()
