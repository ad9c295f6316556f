"""Session settings and the shared work folder."""

from carelake.session import RECOMMENDED_CONF, checkpoint_root, cluster_conf, work_folder


def test_cluster_settings_scale_with_cores():
    small, large = cluster_conf(16), cluster_conf(4000)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert large["spark.sql.shuffle.partitions"] == "16000"
    assert large["spark.sql.adaptive.enabled"] == "true"
    assert set(RECOMMENDED_CONF) <= set(large)


def test_work_folders_live_under_the_shared_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert work_folder(spark, "streams", "x").startswith(root)
