"""Loads that write: full rebuild, month backfill, incremental batches, staging truncate, CSV feeds."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from estrela.plans.backfill import backfill_months, read_stored_fact, store_fact
from estrela.plans.incremental import IncrementalLoad
from estrela.plans.staging import staging_truncate
from estrela.operators.snapshot import current_by_int_key
from estrela.plans.warehouse import Warehouse
from estrela.sources.csv_feed import read_csv_feed, staged_row_text
from estrela.sources.feeds import FEED_COLUMNS, read_feeds
from tests.feeds import feed, worked_example

AS_OF = dt.date(2024, 12, 31)
LOAD_TS = dt.datetime(2025, 4, 1, tzinfo=dt.timezone.utc)


def same_rows(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backfill_touches_only_its_months(spark, data_root, scratch_dir):
    feeds = read_feeds(spark, os.path.join(data_root, "sf0.001"))
    wh = Warehouse(spark, feeds, as_of=AS_OF, load_ts=LOAD_TS, dense_keys=False)
    path = f"{scratch_dir}/fact"
    store_fact(wh.fact_natural, path)
    before = {f: os.path.getmtime(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("mes_pedido=")}
    backfill_months(wh, path, "2023-02", "2023-03")
    backfill_months(wh, path, "2023-02", "2023-03")
    after = {f: os.path.getmtime(os.path.join(path, f)) for f in os.listdir(path) if f.startswith("mes_pedido=")}
    changed = {f for f in before if before[f] != after.get(f)}
    assert changed <= {"mes_pedido=2023-02", "mes_pedido=2023-03"}
    assert same_rows(read_stored_fact(spark, path), wh.fact_natural)


def test_incremental_load_resumes_and_equals_rebuild(spark, data_root, scratch_dir):
    feeds = read_feeds(spark, os.path.join(data_root, "sf0.001"))
    for name in ("pedidos", "clientes", "vendedores"):
        assert feeds[name].filter("batch_id > 400").count() > 0
    state = f"{scratch_dir}/incremental"
    first = IncrementalLoad(spark, feeds, state)
    assert first.run(max_batches=400) == 400
    committed = first.committed_batch()
    seen = {name: df.filter(F.col("batch_id") <= committed) for name, df in feeds.items()}
    assert same_rows(first.fact(), Warehouse(spark, seen, as_of=AS_OF, load_ts=LOAD_TS).fact_natural)
    resumed = IncrementalLoad(spark, feeds, state)
    assert min(resumed.pending_batches()) > committed
    resumed.run()
    assert resumed.pending_batches() == []
    log = resumed.progress()
    batches = feeds["pedidos"].select("batch_id").distinct()
    assert log.count() == log.select("batch_id").distinct().count()
    assert batches.join(log, "batch_id", "left_anti").count() == 0
    assert same_rows(resumed.fact(), Warehouse(spark, feeds, as_of=AS_OF, load_ts=LOAD_TS).fact_natural)
    assert same_rows(resumed.master("lojas"), current_by_int_key(feeds["lojas"], "id_loja"))


def test_staging_truncate_is_opt_in(spark, data_root, scratch_dir):
    src = spark.read.parquet(os.path.join(data_root, "sf0.001", "cidades.parquet"))
    path = f"{scratch_dir}/landing/cidades"
    src.write.parquet(path)
    kept = staging_truncate(spark, {"cidades": path}).first()
    assert kept["rows_before"] == kept["rows_after"] == src.count()
    for load in (None, lambda: False):
        with pytest.raises(ValueError):
            staging_truncate(spark, {"cidades": path}, enabled=True, after_load=load)
    assert spark.read.parquet(path).count() == src.count()
    loaded = []
    emptied = staging_truncate(spark, {"cidades": path}, enabled=True, after_load=lambda: not loaded.append(1)).first()
    assert loaded == [1] and emptied["rows_after"] == 0
    assert spark.read.parquet(path).schema == src.schema


def test_csv_reader_binds_by_position_and_flags_bad_lines(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "lojas")
    os.makedirs(folder)
    # invented feed lines: BOM, CRLF, a quote kept as text, an empty field, padding and a short line
    text = "﻿id_loja;nome;id_cidade;gerente\r\n01;\"Loja\" A;;Ana \r\n 2 ;B;3;x\r\n4;short\r\n"
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    staged = read_csv_feed(spark, folder, "lojas")
    got = {r["line_no"]: r for r in staged.collect()}
    assert list(got[1][c] for c in FEED_COLUMNS["lojas"]) == ["01", '"Loja" A', None, "Ana "]
    assert got[2]["id_loja"] == " 2 " and not got[2]["_corrupt"]
    assert got[3]["_corrupt"] and got[3]["_raw_line"] == "4;short"
    texts = {r["line_no"]: r["row_text"] for r in staged_row_text(staged, "lojas").collect()}
    assert texts == {1: '01;"Loja" A;;Ana ', 2: " 2 ;B;3;x", 3: "4;short"}


def test_csv_line_numbers_span_files_and_splits(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "cidades")
    os.makedirs(folder)
    for part, (lo, hi) in enumerate([(0, 3000), (3000, 3500)]):
        with open(os.path.join(folder, f"part-{part}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write("﻿id_cidade;nome_cidade;uf\n" + "".join(f"{i};c{i};SP\n" for i in range(lo, hi)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        staged = read_csv_feed(spark, folder, "cidades").select("line_no", "id_cidade").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r[0], int(r[1])) for r in staged) == [(i + 1, i) for i in range(3500)]


def test_replacing_months_empties_a_month_left_without_rows(spark, scratch_dir):
    from estrela.sources.tables import replace_partition_values

    path = f"{scratch_dir}/by_month"
    rows = spark.createDataFrame([(1, "2024-01"), (2, "2024-02"), (3, "2024-03")], "x int, mes string")
    rows.write.partitionBy("mes").parquet(path)
    # order 2 moved from February to March: February now has no rows
    moved = spark.createDataFrame([(2, "2024-03"), (3, "2024-03")], "x int, mes string")
    replace_partition_values(moved, path, "mes", ["2024-02", "2024-03"])
    got = sorted(tuple(r) for r in spark.read.parquet(path).select("x", "mes").collect())
    assert got == [(1, "2024-01"), (2, "2024-03"), (3, "2024-03")]
    assert not any(name.startswith("mes=2024-02") for name in os.listdir(path))


def test_incremental_load_survives_a_stop_at_any_step(spark, scratch_dir):
    feeds = worked_example(spark)
    later = {
        # customer 77 arrives after their order, which an even later batch gives to an unknown customer
        "clientes": [("77", "rui", "01/07/1990", "M", "1", 2)],
        "pedidos": [("5", "88", "1", "10/03/2024", "0", 5)],
        # the only store moves to an unknown city and back, so its seller leaves the dimension for a while
        "lojas": [("1", "Web", "9", "G1", 3), ("1", "Web", "1", "G1", 4)],
    }
    for name, rows in later.items():
        feeds[name] = feeds[name].unionByName(feed(spark, name, rows))

    def rebuilt(last):
        seen = {name: df.filter(F.col("batch_id") <= last) for name, df in feeds.items()}
        return Warehouse(spark, seen, as_of=AS_OF, load_ts=LOAD_TS).fact_natural

    state = f"{scratch_dir}/stops"
    assert IncrementalLoad(spark, feeds, state).fact().count() == 0

    def stop(*args):
        raise RuntimeError("stopped")

    stops = {2: "_changes", 3: "_fact_as_of", 4: "_commit"}
    for batch in range(1, 6):
        if batch in stops:
            load = IncrementalLoad(spark, feeds, state)
            setattr(load, stops[batch], stop)
            with pytest.raises(RuntimeError):
                load.run()
        load = IncrementalLoad(spark, feeds, state)
        assert load.run(max_batches=1) == 1 and load.committed_batch() == batch
        assert same_rows(load.fact(), rebuilt(batch))
    assert load.fact().filter("id_cliente = 77").count() == 0 and load.run() == 0


def test_incremental_load_keeps_the_batches_committed_before_a_stop(spark, scratch_dir):
    feeds = worked_example(spark)
    feeds["itens_pedidos"] = feeds["itens_pedidos"].unionByName(
        feed(spark, "itens_pedidos", [("3", "2", "4", "2", "0", 2), ("4", "3", "1", "5", "0", 3)]))
    load = IncrementalLoad(spark, feeds, f"{scratch_dir}/half")
    commit = load._commit

    def stop_at_third(batch, run):
        if batch == 3:
            raise RuntimeError("stopped")
        commit(batch, run)

    load._commit = stop_at_third
    with pytest.raises(RuntimeError):
        load.run()
    again = IncrementalLoad(spark, feeds, f"{scratch_dir}/half")
    assert again.committed_batch() == 2 and again.fact().count() == 8
    assert again.run() == 1 and again.fact().count() == 10
    assert same_rows(again.fact(), Warehouse(spark, feeds, as_of=AS_OF, load_ts=LOAD_TS).fact_natural)


def test_incremental_fact_of_one_run_is_read_without_joining_its_rows_again(spark, scratch_dir):
    feeds = worked_example(spark)
    load = IncrementalLoad(spark, feeds, f"{scratch_dir}/one-run")
    load.run()
    plan = load.fact()._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" not in plan and "/changes" not in plan and plan.count("Join") == 1
    assert same_rows(load.fact(), Warehouse(spark, feeds, as_of=AS_OF, load_ts=LOAD_TS).fact_natural)
