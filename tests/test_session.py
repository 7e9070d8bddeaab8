from types import SimpleNamespace

from metrolens.session import output_root


def test_stored_tables_go_below_a_mounted_warehouse_on_a_cluster():
    settings = {"spark.sql.warehouse.dir": "/mnt/shared/warehouse"}
    session = SimpleNamespace(conf=settings, sparkContext=SimpleNamespace(master="spark://host:7077"))
    assert output_root(session) == "/mnt/shared/warehouse/metrolens"
