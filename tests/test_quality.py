"""Integrity checks and feed profiling on planted violations."""

from __future__ import annotations

from estrela.operators import facts, quality
from estrela.plans.warehouse import Warehouse
from tests.feeds import feed, worked_example


def test_unique_counts_versions_and_batches(spark):
    feeds = worked_example(spark)
    feeds["clientes"] = feed(spark, "clientes", [("1", "a", None, "F", "1", 1), ("01", "a", None, "F", "1", 2),
                                                 ("1", "a", None, "F", "1", 2), ("2", "b", None, "M", "1", 1)])
    dups = {(r["feed"], r["id"]): r for r in quality.check_unique(feeds).collect()}
    assert (dups[("clientes", 1)]["n_rows"], dups[("clientes", 1)]["n_versions"], dups[("clientes", 1)]["n_batches"]) == (3, 2, 2)
    assert dups[("entregas", 4)]["n_rows"] == 2
    assert ("clientes", 2) not in dups


def test_foreign_keys_find_orphans(spark):
    feeds = worked_example(spark)
    got = {(r["relation"], r["missing_id"]): r["n_rows"] for r in quality.check_foreign_keys(feeds).collect()}
    assert got == {("pedidos.id_cliente", 77): 1, ("itens_pedidos.id_produto", 99): 1}


def test_not_null_and_lengths_report_zeros_too(spark):
    df = spark.createDataFrame([(None, "abc"), ("x", "abcdef")], "a string, b string")
    nulls = {r["coluna"]: r["nulos"] for r in quality.check_not_null({"t": df}, {"t": ["a", "b"]}).collect()}
    assert nulls == {"a": 1, "b": 0}
    widths = {r["coluna"]: r["excedentes"] for r in quality.check_lengths({"t": df}, {"t": {"a": 1, "b": 3}}).collect()}
    assert widths == {"a": 0, "b": 1}


def test_quarantine_first_rule_wins(spark):
    rows = [("x", "1", "2", "10", "0"), ("1", "y", "z", "10", "0"), ("2", "1", "2,0", "10", "0"),
            ("3", None, "2", "1.234,56", "0"), ("4", "1", "2", "10", "10%"), ("5", "1", "2", "10", None)]
    items = feed(spark, "itens_pedidos", rows)
    got = sorted((r["row_text"], r["rule"]) for r in quality.quarantined_rows("itens_pedidos", items).collect())
    assert got == sorted([("x;1;2;10;0", "bad_id"), ("1;y;z;10;0", "bad_ref"), ("2;1;2,0;10;0", "bad_number"),
                          ("3;;2;1.234,56;0", "bad_number"), ("4;1;2;10;10%", "bad_number")])
    assert quality.accepted_rows("itens_pedidos", items).count() == 1


def test_profile_and_exact_duplicates(spark):
    cities = feed(spark, "cidades", [(" 1", "a", "SP"), ("1", "a", "SP"), ("1", "a", "SP"), ("x", "", None)])
    prof = {r["coluna"]: r for r in quality.profile_feed("cidades", cities).collect()}
    assert (prof["id_cidade"]["n_unparsable"], prof["id_cidade"]["n_padded"], prof["id_cidade"]["max_len"]) == (1, 1, 2)
    assert (prof["nome_cidade"]["n_blank"], prof["uf"]["n_null"]) == (1, 1)
    dup = quality.exact_duplicates("cidades", cities).first()
    assert (dup["n_rows"], dup["n_distinct"], dup["n_extra"], dup["n_groups"]) == (4, 3, 1, 1)


def test_padded_forms(spark):
    feeds = worked_example(spark)
    feeds["lojas"] = feed(spark, "lojas", [("01", "a", "7", None), ("1", "a", " 7 ", None), ("2", "b", "x", None)])
    got = {(r["coluna"], r["id"]): list(r["forms"]) for r in quality.padded_id_conflicts(feeds).collect()}
    assert got == {("lojas.id_loja", 1): ["01", "1"], ("lojas.id_cidade", 7): [" 7 ", "7"]}


def test_seller_store_history_lists_each_stay(spark):
    from estrela.operators.quality import seller_store_history
    from tests.feeds import feed

    rows = [("07", "ana", "5", 1), ("7", "ana", "5", 30), ("7", "ana", "9", 40), ("7", "ana", "5", 90), ("7", "ana", "5", 90), ("x", "b", "1", 1)]
    found = seller_store_history(feed(spark, "vendedores", rows)).collect()
    assert sorted(tuple(r) for r in found) == [(7, 5, 1, 30, False), (7, 5, 90, 90, True), (7, 9, 40, 40, False)]


def test_freight_of_repeated_deliveries_keeps_all_digits(spark):
    feeds = worked_example(spark)
    most = "9999999999999999,99"
    feeds["entregas"] = feed(spark, "entregas", [("9", "3", "11/03/2024", "rapido", most), ("9", "3", "11/03/2024", "rapido", most)])
    wh = Warehouse(spark, feeds, dense_keys=False)
    row = quality.freight_share_gap(wh.deliveries, wh.order_line_base, facts.freight_allocation(wh.order_line_base), wh.fact_wide).first()
    assert str(row["custo_frete"]) == "19999999999999999.98"


def test_referenced_keys_are_never_broadcast(spark):
    refs, keys = spark.createDataFrame([(1,), (2,), (2,)], "ref int"), spark.createDataFrame([(1,)], "key int")
    missing = quality.missing_references(refs, keys, "a.b")
    assert "BroadcastHashJoin" not in missing._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in missing.collect()] == [("a.b", 2, 2)]
