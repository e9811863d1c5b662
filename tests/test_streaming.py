"""Streaming jobs end equal to the batch results, however batches are grouped and restarted."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from estrela.operators.snapshot import current_by_int_key
from estrela.operators.typing import typed_orders
from estrela.plans.warehouse import Warehouse
from estrela.sources.feeds import read_feeds
from estrela.streaming import jobs as streaming
from tests.feeds import feed

AS_OF = dt.date(2024, 12, 31)
LOAD_TS = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def land(spark, feeds, names, root, files, upto=None):
    paths = {}
    for name in names:
        df = feeds[name] if upto is None else feeds[name].filter(F.col("batch_id") <= upto)
        path = f"{root}/landing/{name}"
        df.repartitionByRange(files, "batch_id").write.mode("append").parquet(path)
        paths[name] = path
    return paths


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fact_ingest_survives_restart_and_regrouping(spark, data_root, scratch_dir):
    feeds = read_feeds(spark, os.path.join(data_root, "sf0.001"))
    names = ["pedidos", "itens_pedidos", "entregas"]
    masters = {k: feeds[k] for k in ["clientes", "cidades", "produtos", "lojas", "vendedores"]}
    root = f"{scratch_dir}/ingest"
    early = {n: feeds[n].filter(F.col("batch_id") <= 500) for n in names}
    late = {n: feeds[n].filter(F.col("batch_id") > 500) for n in names}
    land(spark, early, names, root, 3)
    streaming.fact_ingest(spark, {n: f"{root}/landing/{n}" for n in names}, masters, f"{root}/state", AS_OF, LOAD_TS)
    land(spark, late, names, root, 5)
    result = streaming.fact_ingest(spark, {n: f"{root}/landing/{n}" for n in names}, masters, f"{root}/state",
                                   AS_OF, LOAD_TS)
    expected = Warehouse(spark, feeds, as_of=AS_OF, load_ts=LOAD_TS).fact_natural
    assert same_rows(result, expected)


def test_order_state_counts_versions(spark, data_root, scratch_dir):
    feeds = read_feeds(spark, os.path.join(data_root, "sf0.001"), ["pedidos"])
    paths = land(spark, feeds, ["pedidos"], scratch_dir, 4)
    state = streaming.order_state(spark, paths["pedidos"], f"{scratch_dir}/state")
    expected = typed_orders(current_by_int_key(feeds["pedidos"], "id_pedido"))
    assert same_rows(state.drop("versions"), expected)
    assert state.filter(F.col("versions") > 1).count() > 0


def test_resent_earlier_content_is_current_again(spark, scratch_dir):
    a, b = ("7", "1", "1", "10/03/2024", "5"), ("7", "1", "2", "10/03/2024", "6")
    rows = [feed(spark, "pedidos", [row], batch) for batch, row in ((1, a), (2, b), (3, a))]
    for name, groups in (("one", [rows]), ("three", [[r] for r in rows])):
        for group in groups:
            for row in group:
                row.write.mode("append").parquet(f"{scratch_dir}/{name}/landing")
            state = streaming.order_state(spark, f"{scratch_dir}/{name}/landing", f"{scratch_dir}/{name}/state")
        found = state.first()
        assert (found["id_vendedor"], found["batch_id"], found["versions"]) == (1, 3, 2)


def test_orders_delivered_before_their_date_raise_no_alert(spark, scratch_dir):
    orders = feed(spark, "pedidos", [(str(i), "1", "1", "10/03/2024", "5") for i in range(1, 6)])
    deliveries = feed(spark, "entregas", [
        ("1", "1", "01/03/2024", "101 x", "1"), ("2", "2", "30/03/2024", "101 x", "1"), ("3", "3", "31/03/2024", "101 x", "1"),
        ("4", "4", None, "101 x", "1")])
    orders.write.parquet(f"{scratch_dir}/pedidos")
    deliveries.write.parquet(f"{scratch_dir}/entregas")
    found = streaming.undelivered_orders(spark, f"{scratch_dir}/pedidos", f"{scratch_dir}/entregas", f"{scratch_dir}/state")
    assert {r["id_pedido"]: (r["first_delivery"], r["n_deliveries"]) for r in found.collect()} == {
        3: (dt.date(2024, 3, 31), 1), 4: (None, 1), 5: (None, 0)}


def test_each_line_is_stored_once(spark, scratch_dir):
    for batch in range(1, 4):
        feed(spark, "itens_pedidos", [("7", str(batch), "1", "5", "0")], batch).write.mode("append").parquet(f"{scratch_dir}/landing")
        streaming.maintain_order_lines(spark, f"{scratch_dir}/landing", f"{scratch_dir}/state")
    stored = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").parquet(f"{scratch_dir}/state/lines/log")
    assert stored.count() == streaming.lines_from_state(spark, f"{scratch_dir}/state").count() == 3


def test_a_micro_batch_takes_a_file_for_each_core(spark, scratch_dir):
    cores, root = spark.sparkContext.defaultParallelism, f"{scratch_dir}/files-per-core"
    lines = feed(spark, "itens_pedidos", [(str(i), "1", "1", "2,00", "0") for i in range(2 * cores)])
    lines.repartitionByRange(2 * cores, "id_pedido").write.parquet(f"{root}/landing")
    streaming.maintain_order_lines(spark, f"{root}/landing", root)
    log = spark.read.parquet(f"{root}/lines/log")
    assert sorted(r["count"] for r in log.groupBy("epoch").count().collect())[-1] >= cores
    assert log.count() == 2 * cores
