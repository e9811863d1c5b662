"""Data-quality checks on the raw feeds and the built tables.

Constraints a database would enforce (unique keys, foreign keys, NOT NULL,
column widths) become jobs that return the violating rows or counts, so a
load can report them and refuse to publish. Each check scans its inputs once
and aggregates on the executors; only small result tables leave Spark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.functions.parsing import (
    is_present,
    parse_date,
    parse_decimal,
    parse_int,
    parse_quantity,
    row_text,
    trim_spaces,
    utc_load_date,
)
from estrela.operators.snapshot import current_by_int_key
from estrela.operators.typing import typed_deliveries, typed_items, typed_orders
from estrela.sources.feeds import FEED_COLUMNS


class PublishBlocked(RuntimeError):
    """Raised when a gate finds violations that must stop a table from being published."""


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


# unique keys -----------------------------------------------------------------

UNIQUE_KEYS = [
    ("clientes", "id_cliente"), ("cidades", "id_cidade"), ("produtos", "id_produto"),
    ("lojas", "id_loja"), ("vendedores", "id_vendedor"), ("pedidos", "id_pedido"),
    ("entregas", "id_pedido"),
]


def duplicate_keys(df: DataFrame, key: Column, attributes: list[str]) -> DataFrame:
    """Keys seen in more than one row: row count, distinct row versions and distinct batches."""
    return (
        df.withColumn("_key", key)
        .filter(F.col("_key").isNotNull())
        .groupBy("_key")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct(F.struct(*attributes)).alias("n_versions"),
            F.countDistinct("batch_id").alias("n_batches"),
        )
        .filter(F.col("n_rows") > 1)
        .withColumnRenamed("_key", "id")
    )


def check_unique(feeds: dict[str, DataFrame]) -> DataFrame:
    """Integer keys that occur more than once in a feed (feed, id, n_rows, n_versions, n_batches)."""
    parts = []
    for feed, key in UNIQUE_KEYS:
        dup = duplicate_keys(feeds[feed], parse_int(key), FEED_COLUMNS[feed])
        parts.append(dup.select(F.lit(feed).alias("feed"), "id", "n_rows", "n_versions", "n_batches"))
    return _union(parts)


def assert_unique(df: DataFrame, keys: list[str], what: str) -> None:
    """Refuse to go on when ``keys`` repeat in ``df`` (a source that would merge ambiguously)."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(5).collect()
    if dup:
        raise PublishBlocked(f"{what}: duplicate keys {[tuple(r)[:-1] for r in dup]}")


# foreign keys ----------------------------------------------------------------

def missing_references(child_refs: DataFrame, parent_keys: DataFrame, relation: str) -> DataFrame:
    """Child references with no parent row: (relation, missing_id, n_rows).

    References are counted per value before the anti join, so each distinct
    value crosses the shuffle once however many rows carry it. Distinct keys are
    already dealt by key, so the sides are merged; none is held in memory.
    """
    counted = child_refs.filter(F.col("ref").isNotNull()).groupBy("ref").agg(F.count(F.lit(1)).alias("n_rows"))
    missing = counted.join(parent_keys.hint("merge"), counted["ref"] == parent_keys["key"], "left_anti")
    return missing.select(F.lit(relation).alias("relation"), F.col("ref").alias("missing_id"), "n_rows")


def check_foreign_keys(feeds: dict[str, DataFrame]) -> DataFrame:
    """References from one feed to another that point at no existing row."""
    def keys(feed: str) -> DataFrame:
        return feeds[feed].select(parse_int(FEED_COLUMNS[feed][0]).alias("key")).filter(
            F.col("key").isNotNull()).distinct()

    def current(feed: str) -> DataFrame:
        return current_by_int_key(feeds[feed], FEED_COLUMNS[feed][0])

    items = typed_items(feeds["itens_pedidos"])
    dels = typed_deliveries(feeds["entregas"])
    orders = current("pedidos")
    relations = [
        ("clientes.id_cidade", current("clientes").select(parse_int("id_cidade").alias("ref")), "cidades"),
        ("lojas.id_cidade", current("lojas").select(parse_int("id_cidade").alias("ref")), "cidades"),
        ("vendedores.id_loja", current("vendedores").select(parse_int("id_loja").alias("ref")), "lojas"),
        ("pedidos.id_cliente", orders.select(parse_int("id_cliente").alias("ref")), "clientes"),
        ("pedidos.id_vendedor", orders.select(parse_int("id_vendedor").alias("ref")), "vendedores"),
        ("itens_pedidos.id_pedido", items.select(F.col("id_pedido").alias("ref")), "pedidos"),
        ("entregas.id_pedido", dels.select(F.col("id_pedido").alias("ref")), "pedidos"),
        ("itens_pedidos.id_produto", items.select(F.col("id_produto").alias("ref")), "produtos"),
    ]
    return _union([missing_references(refs, keys(parent), rel) for rel, refs, parent in relations])


def table_orphans(child: DataFrame, column: str, parent: DataFrame, parent_key: str, relation: str) -> DataFrame:
    """Foreign-key orphans between two built tables (NULL references pass)."""
    refs = child.select(F.col(column).alias("ref"))
    keys = parent.select(F.col(parent_key).alias("key")).distinct()
    return missing_references(refs, keys, relation)


# required columns and widths -------------------------------------------------

def null_counts(table: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL count of each listed column of one table, zeros included, in one pass."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    return agg.select(F.lit(table).alias("tabela"), F.expr(f"stack({len(columns)}, {stack}) as (coluna, nulos)"))


def check_not_null(tables: dict[str, DataFrame], required: dict[str, list[str]]) -> DataFrame:
    """NULLs in every required column (tabela, coluna, nulos)."""
    return _union([null_counts(t, tables[t], cols) for t, cols in required.items()])


def assert_no_nulls(counts: DataFrame) -> None:
    """Block publishing when any required column holds NULLs."""
    bad = counts.filter(F.col("nulos") > 0).collect()
    if bad:
        raise PublishBlocked("required columns hold NULLs: " + ", ".join(
            f"{r['tabela']}.{r['coluna']}={r['nulos']}" for r in bad))


def over_width_counts(table: str, df: DataFrame, limits: dict[str, int]) -> DataFrame:
    """Values longer than each column's declared width (Unicode characters)."""
    agg = df.agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in limits.items()])
    stack = ", ".join(f"'{c}', {n}, `{c}`" for c, n in limits.items())
    return agg.select(F.lit(table).alias("tabela"),
                      F.expr(f"stack({len(limits)}, {stack}) as (coluna, limite, excedentes)"))


def check_lengths(tables: dict[str, DataFrame], widths: dict[str, dict[str, int]]) -> DataFrame:
    """Over-width values per table and column (tabela, coluna, limite, excedentes)."""
    return _union([over_width_counts(t, tables[t], limits) for t, limits in widths.items()])


# feed profiling ----------------------------------------------------------------

TEXT_ID_COLUMNS = {"id_gerente", "gerente"}
MONEY_COLUMNS = {"preco_unitario", "valor_total", "custo_frete"}
DATE_COLUMNS = {"data_nascimento", "data_pedido", "data_entrega"}


def column_parser(column: str):
    """The parse rule of a feed column, or None for free text."""
    if column in TEXT_ID_COLUMNS:
        return None
    if column == "quantidade":
        return parse_quantity
    if column.startswith("id_"):
        return parse_int
    if column in MONEY_COLUMNS:
        return lambda c: parse_decimal(c, 18, 2)
    if column == "desconto":
        return lambda c: parse_decimal(c, 10, 4)
    if column in DATE_COLUMNS:
        return parse_date
    return None


def profile_feed(feed: str, df: DataFrame) -> DataFrame:
    """Missing, blank, unparsable, padded and longest values of every business column, in one scan."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    cols = FEED_COLUMNS[feed]
    for i, c in enumerate(cols):
        col = F.col(c)
        blank = col.isNotNull() & (trim_spaces(c) == "")
        parser = column_parser(c)
        unparsable = F.lit(False) if parser is None else (is_present(c) & parser(c).isNull())
        aggs += [
            F.count_if(col.isNull()).alias(f"n{i}_null"),
            F.count_if(blank).alias(f"n{i}_blank"),
            F.count_if(unparsable).alias(f"n{i}_bad"),
            F.count_if(col != trim_spaces(c)).alias(f"n{i}_pad"),
            F.max(F.length(col)).alias(f"n{i}_len"),
        ]
    agg = df.agg(*aggs)
    stack = ", ".join(
        f"'{c}', n{i}_null, n{i}_blank, n{i}_bad, n{i}_pad, n{i}_len" for i, c in enumerate(cols)
    )
    return agg.select(
        F.lit(feed).alias("feed"),
        F.expr(f"stack({len(cols)}, {stack}) as (coluna, n_null, n_blank, n_unparsable, n_padded, max_len)"),
        F.col("_n").alias("n_rows"),
    ).select("feed", "coluna", "n_rows", "n_null", "n_blank", "n_unparsable", "n_padded",
             F.col("max_len").cast("int").alias("max_len"))


def feed_column_profile(feeds: dict[str, DataFrame]) -> DataFrame:
    return _union([profile_feed(f, feeds[f]) for f in FEED_COLUMNS])


def exact_duplicates(feed: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, extra copies and repeated groups of one feed (all columns compared)."""
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.sum("_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count_if(F.col("_copies") > 1).alias("n_groups"),
    ).select(
        F.lit(feed).alias("feed"),
        F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint")).alias("n_rows"),
        "n_distinct",
        (F.coalesce(F.col("n_rows"), F.lit(0).cast("bigint")) - F.col("n_distinct")).alias("n_extra"),
        "n_groups",
    )


def exact_duplicate_rows(feeds: dict[str, DataFrame]) -> DataFrame:
    return _union([exact_duplicates(f, feeds[f]) for f in FEED_COLUMNS])


# quarantine ------------------------------------------------------------------

OWN_ID = {"itens_pedidos": "id_pedido", "entregas": "id_pedido"}
REFERENCES = {
    "clientes": ["id_cidade"], "lojas": ["id_cidade"], "vendedores": ["id_loja"],
    "pedidos": ["id_cliente", "id_vendedor"], "itens_pedidos": ["id_produto"],
}
NUMBERS = {
    "produtos": {"preco_unitario": (18, 2)},
    "pedidos": {"valor_total": (18, 2)},
    "itens_pedidos": {"quantidade": None, "preco_unitario": (18, 2), "desconto": (10, 4)},
    "entregas": {"custo_frete": (18, 2)},
}
QUARANTINE_FEEDS = ["clientes", "cidades", "produtos", "lojas", "vendedores", "pedidos", "itens_pedidos", "entregas"]


def _any(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conds, F.lit(False))


def rejection_rule(feed: str) -> Column:
    """The first validation rule a row breaks, or NULL for a clean row.

    Order: bad_id (own id not an integer), bad_ref (a present reference not an
    integer), bad_date (a present date that does not parse), bad_number (a
    present quantity, price, rate, total or freight that does not parse).
    """
    cols = FEED_COLUMNS[feed]
    own = OWN_ID.get(feed, cols[0])
    bad_ref = _any([is_present(c) & parse_int(c).isNull() for c in REFERENCES.get(feed, [])])
    bad_date = _any([is_present(c) & parse_date(c).isNull() for c in cols if c in DATE_COLUMNS])
    numbers = []
    for c, scale in NUMBERS.get(feed, {}).items():
        parsed = parse_quantity(c) if scale is None else parse_decimal(c, *scale)
        numbers.append(is_present(c) & parsed.isNull())
    return (
        F.when(parse_int(own).isNull(), "bad_id")
        .when(bad_ref, "bad_ref")
        .when(bad_date, "bad_date")
        .when(_any(numbers), "bad_number")
    )


def with_rejection(feed: str, df: DataFrame) -> DataFrame:
    return df.withColumn("_rule", rejection_rule(feed))


def quarantined_rows(feed: str, df: DataFrame) -> DataFrame:
    """Rejected rows of one feed: feed, batch_id, rule and the raw row text."""
    return with_rejection(feed, df).filter(F.col("_rule").isNotNull()).select(
        F.lit(feed).alias("feed"), "batch_id", F.col("_rule").alias("rule"),
        row_text(FEED_COLUMNS[feed]).alias("row_text"),
    )


def accepted_rows(feed: str, df: DataFrame) -> DataFrame:
    """The rows of one feed that pass every validation rule, unchanged."""
    return with_rejection(feed, df).filter(F.col("_rule").isNull()).drop("_rule")


# arrivals and reconciliations --------------------------------------------------

def late_arrivals(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rows per feed and days between business date and load date."""
    orders = feeds["pedidos"].select(parse_date("data_pedido").alias("d"), "loaded_at")
    current = typed_orders(current_by_int_key(feeds["pedidos"], "id_pedido")).select(
        "id_pedido", F.col("data_pedido").alias("d"))
    items = feeds["itens_pedidos"].select(parse_int("id_pedido").alias("id_pedido"), "loaded_at").join(
        current, "id_pedido", "inner")
    dels = feeds["entregas"].select(parse_date("data_entrega").alias("d"), "loaded_at")
    parts = []
    for feed, df in [("pedidos", orders), ("itens_pedidos", items), ("entregas", dels)]:
        parts.append(
            df.filter(F.col("d").isNotNull())
            .select(F.lit(feed).alias("feed"), F.datediff(utc_load_date("loaded_at"), F.col("d")).alias("lag_days"))
            .groupBy("feed", "lag_days").agg(F.count(F.lit(1)).alias("n_rows"))
        )
    return _union(parts)


def order_total_mismatch(orders: DataFrame, amounts: DataFrame) -> DataFrame:
    """Current orders whose stated total is missing or differs from the net of their lines."""
    nets = amounts.groupBy("id_pedido").agg(F.sum("valor_liquido").cast("decimal(28,2)").alias("lines_net"))
    joined = orders.select("id_pedido", "valor_total").join(nets, "id_pedido", "left")
    return joined.filter(
        F.col("valor_total").isNull() | F.col("lines_net").isNull() | (F.col("valor_total") != F.col("lines_net"))
    ).select("id_pedido", "valor_total", "lines_net",
             (F.col("valor_total") - F.col("lines_net")).cast("decimal(28,2)").alias("diff"))


def freight_share_gap(deliveries: DataFrame, base: DataFrame, allocation: DataFrame, fact_wide: DataFrame) -> DataFrame:
    """Per delivery of an order with lines: its freight, the shares allocated and those in the fact."""
    key = ["id_pedido", "id_entrega"]
    orders_with_lines = base.select("id_pedido").distinct()
    freight = (
        deliveries.filter(F.col("custo_frete").isNotNull())
        .join(orders_with_lines, "id_pedido", "left_semi")
        .groupBy(*key).agg(F.sum("custo_frete").cast("decimal(28,2)").alias("custo_frete"))
    )
    allocated = allocation.groupBy(*key).agg(F.sum("valor_frete").cast("decimal(28,2)").alias("allocated"))
    in_fact = fact_wide.groupBy(F.col("numero_pedido").alias("id_pedido"), "id_entrega").agg(
        F.sum("valor_frete").cast("decimal(28,2)").alias("in_fact"))

    def null_safe(left: DataFrame, right: DataFrame) -> DataFrame:
        r = right.withColumnRenamed("id_pedido", "_p").withColumnRenamed("id_entrega", "_e")
        cond = (left["id_pedido"] == r["_p"]) & left["id_entrega"].eqNullSafe(r["_e"])
        return left.join(r, cond, "left").drop("_p", "_e")

    out = null_safe(null_safe(freight, allocated), in_fact)
    in_fact_total = F.coalesce(F.col("in_fact"), F.lit(0).cast("decimal(28,2)"))
    return out.select(
        "id_pedido", "id_entrega", "custo_frete", "allocated",
        in_fact_total.alias("in_fact"),
        (F.col("custo_frete") - in_fact_total).cast("decimal(28,2)").alias("gap"),
    )


def multi_delivery_inflation(fact_wide: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Orders with several deliveries: fact net, net of the lines behind it, and the excess.

    Every line that reaches the fact appears once per delivery row of its
    order, so the lines' own net is the fact net divided by that count.
    """
    n_del = deliveries.groupBy("id_pedido").agg(F.count(F.lit(1)).alias("n_deliveries")).filter(
        F.col("n_deliveries") > 1)
    per_order = fact_wide.groupBy(F.col("numero_pedido").alias("id_pedido")).agg(
        F.sum("valor_liquido").cast("decimal(28,2)").alias("fact_net"))
    joined = per_order.join(n_del, "id_pedido", "inner")
    lines_net = (F.col("fact_net") / F.col("n_deliveries")).cast("decimal(28,2)")
    return joined.select(
        F.col("id_pedido").alias("numero_pedido"), "n_deliveries", "fact_net",
        lines_net.alias("lines_net"), (F.col("fact_net") - lines_net).cast("decimal(28,2)").alias("excess"),
    )


PADDED_ID_COLUMNS = [
    ("cidades", "id_cidade"), ("lojas", "id_loja"), ("lojas", "id_cidade"), ("clientes", "id_cidade"),
]


def padded_id_conflicts(feeds: dict[str, DataFrame]) -> DataFrame:
    """Integer ids written in several text forms ('7', '07', ' 7 ') per id column."""
    parts = []
    for feed, column in PADDED_ID_COLUMNS:
        forms = feeds[feed].select(F.col(column).alias("form")).filter(F.col("form").isNotNull()).distinct()
        grouped = (
            forms.withColumn("id", parse_int("form"))
            .filter(F.col("id").isNotNull())
            .groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_forms"), F.array_sort(F.collect_list("form")).alias("forms"))
            .filter(F.col("n_forms") > 1)
        )
        parts.append(grouped.select(F.lit(f"{feed}.{column}").alias("coluna"), "id", "n_forms", "forms"))
    return _union(parts)


def customer_city_moves(clientes: DataFrame) -> DataFrame:
    """Re-sent customers whose city changed: one row per change, with the batch that brought it.

    Each customer's rows are first reduced to one version per batch (the
    greatest row of the batch, as in the current snapshot), so the window
    that compares consecutive versions runs over a handful of rows per
    customer and never over raw repeats.
    """
    cols = [c for c in clientes.columns if c != "batch_id"]
    per_batch = (
        clientes.withColumn("_key", parse_int("id_cliente")).filter(F.col("_key").isNotNull())
        .groupBy("_key", "batch_id").agg(F.max(F.struct(*cols)).alias("_row"))
        .select(F.col("_key").alias("id_cliente"), "batch_id", parse_int(F.col("_row.id_cidade")).alias("id_cidade"))
    )
    w = Window.partitionBy("id_cliente").orderBy("batch_id")
    with_previous = per_batch.withColumn("id_cidade_anterior", F.lag("id_cidade").over(w)).withColumn(
        "_n", F.row_number().over(w))
    return with_previous.filter(
        (F.col("_n") > 1) & ~F.col("id_cidade").eqNullSafe(F.col("id_cidade_anterior"))
    ).select("id_cliente", "batch_id", "id_cidade_anterior", F.col("id_cidade").alias("id_cidade_nova"))


def seller_store_history(vendedores: DataFrame) -> DataFrame:
    """Each unbroken stay of a seller at a store: its first and last batch, and whether it is the current one.

    Batches without the seller don't break a stay. A missing or unreadable
    store counts as a store of its own, NULL.
    """
    seen = vendedores.select(parse_int("id_vendedor").alias("id_vendedor"), parse_int("id_loja").alias("id_loja"), "batch_id").filter(
        F.col("id_vendedor").isNotNull()).distinct()
    of_seller = Window.partitionBy("id_vendedor")
    of_store = Window.partitionBy("id_vendedor", "id_loja").orderBy("batch_id")
    numbered = seen.withColumns({
        "_batch": F.dense_rank().over(of_seller.orderBy("batch_id")),
        "_last": F.max("batch_id").over(of_seller),
    }).withColumn("_stay", F.col("_batch") - F.row_number().over(of_store))
    return numbered.groupBy("id_vendedor", "id_loja", "_stay", "_last").agg(
        F.min("batch_id").alias("first_batch"), F.max("batch_id").alias("last_batch")).select(
        "id_vendedor", "id_loja", "first_batch", "last_batch", (F.col("last_batch") == F.col("_last")).alias("is_current"))
