"""Loads the sales fact batch by batch, with one durable commit per batch.

A run first prepares all pending batches together, then commits them one by
one in ``batch_id`` order:

1. Per master feed, the row of each key and batch joins the stored masters.
2. Each order is paired with the pending batches that change it: those that
   bring its header, lines or deliveries, and those in which its customer, one
   of its products or its seller enters (or leaves) a dimension later.
3. The fact rows of these orders are computed as of each such batch, from rows
   loaded up to that batch only, and tell which batch of the run replaces them. Other orders are not read past step 2.
4. One row per batch is appended to the progress log. It names the run that
   prepared the batch, and only rows of logged runs and batches are ever read.

So a stop at any point leaves the last committed batch current, and a restart
prepares the remaining batches anew. After the last batch the fact equals a full
rebuild.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.functions.parsing import parse_date, parse_decimal, parse_int
from estrela.operators import facts
from estrela.operators.dimensions import UNKNOWN_CARRIER
from estrela.operators.snapshot import current_by_int_key, current_rows
from estrela.operators.typing import typed_deliveries, typed_items
from estrela.sources.feeds import FEED_COLUMNS
from estrela.sources.tables import append_record

MASTER_FEEDS = ["clientes", "cidades", "produtos", "lojas", "vendedores"]
TRANSACTION_FEEDS = ["pedidos", "itens_pedidos", "entregas"]
STILL_VALID = 2**62  # end of a span that no later batch has closed
FACT_SCHEMA = """numero_pedido int, id_cliente int, id_produto int, id_vendedor int, data_pedido date,
    data_entrega date, nome_transportadora string, quantidade int, valor_bruto decimal(18,2),
    valor_desconto decimal(18,2), valor_liquido decimal(18,2), valor_frete decimal(18,2), prazo_entrega_dias int"""


def first_batches(master: DataFrame, key: str) -> DataFrame:
    """The batch in which each key of a master feed first arrived."""
    return master.groupBy(parse_int(key).alias(key)).agg(F.min("batch_id").alias("since"))


def reference_spans(master: DataFrame, key: str, reference: str, name: str) -> DataFrame:
    """From which batch until before which other batch a key pointed at a reference."""
    versions = Window.partitionBy(key).orderBy("batch_id")
    return master.select(parse_int(key).alias(key), parse_int(reference).alias(reference), "batch_id").select(
        key, reference, F.col("batch_id").alias(f"{name}_since"),
        F.lead("batch_id", 1, STILL_VALID).over(versions).alias(f"{name}_until"))


def seller_terms(sellers: DataFrame, stores: DataFrame, cities: DataFrame) -> DataFrame:
    """Unbroken spans of batches in which a seller belongs to the seller dimension.

    A seller belongs while their store is known and lies in a known city.
    """
    spans = (
        reference_spans(sellers, "id_vendedor", "id_loja", "seller")
        .join(reference_spans(stores, "id_loja", "id_cidade", "store"), "id_loja")
        .join(first_batches(cities, "id_cidade"), "id_cidade")
        .select("id_vendedor", F.greatest("seller_since", "store_since", "since").alias("since"),
                F.least("seller_until", "store_until").alias("until"))
        .filter(F.col("since") < F.col("until"))
    )
    in_order = Window.partitionBy("id_vendedor").orderBy("since")
    gap = F.coalesce(F.lag("until").over(in_order) < F.col("since"), F.lit(True))
    return (
        spans.withColumn("gap", gap.cast("int"))
        .withColumn("term", F.sum("gap").over(in_order))
        .groupBy("id_vendedor", "term").agg(F.min("since").alias("since"), F.max("until").alias("until"))
        .drop("term")
    )


# Changed orders' states that one task works out together.
STATES_PER_TASK = 300_000


@contextmanager
def dealt_by_order(spark: SparkSession, states: int) -> Iterator[None]:
    """Lets joins on an order and a batch use rows dealt by order alone, in tasks that don't grow with the load."""
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-states // STATES_PER_TASK))
    settings = {"spark.sql.requireAllClusterKeysForCoPartition": "false", "spark.sql.shuffle.partitions": str(tasks),
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


class IncrementalLoad:
    """The natural-key sales fact and its masters under ``state_dir``, loaded from growing feeds."""

    def __init__(self, spark: SparkSession, feeds: dict[str, DataFrame], state_dir: str):
        self.spark = spark
        self.feeds = feeds
        self.root = state_dir.rstrip("/")
        self.progress_path = f"{self.root}/_progress"

    # progress ----------------------------------------------------------------
    def progress(self) -> DataFrame | None:
        """One row per committed batch with the run that prepared it; None before the first."""
        try:
            return self.spark.read.schema("batch_id bigint, run string, committed_at timestamp").json(self.progress_path)
        except AnalysisException:
            return None

    def committed_batch(self) -> int:
        log = self.progress()
        return 0 if log is None else log.agg(F.max("batch_id")).first()[0] or 0

    def pending_batches(self) -> list[int]:
        """Batch ids not yet committed, in increasing order (one per daily load)."""
        done = self.committed_batch()
        ids = None
        for feed in MASTER_FEEDS + TRANSACTION_FEEDS:
            b = self.feeds[feed].select("batch_id").filter(F.col("batch_id") > done).distinct()
            ids = b if ids is None else ids.union(b)
        return sorted(r[0] for r in ids.distinct().collect())

    def _commit(self, batch: int, run: str) -> None:
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        append_record(self.spark, {"batch_id": batch, "run": run, "committed_at": now},
                      self.progress_path, f"{batch:010d}")

    # stored rows -------------------------------------------------------------
    def _store(self, rows: DataFrame, name: str, run: str) -> None:
        rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("run").parquet(f"{self.root}/{name}")

    def _stored(self, name: str, run: str | None = None) -> DataFrame:
        """Committed rows of a stored table, and those that ``run`` has prepared."""
        rows = self.spark.read.parquet(f"{self.root}/{name}")
        log = self.progress()
        if log is None:
            return rows.filter(F.col("run") == F.lit(run))
        committed = rows.join(log.select("run", "batch_id"), ["run", "batch_id"], "left_semi").select(*rows.columns)
        return committed if run is None else committed.union(rows.filter(F.col("run") == run))

    # preparation -------------------------------------------------------------
    def _store_masters(self, pending: Column, run: str) -> None:
        for feed in MASTER_FEEDS:
            key = parse_int(FEED_COLUMNS[feed][0])
            arrived = self.feeds[feed].filter(pending & key.isNotNull())
            self._store(current_rows(arrived, F.struct(key, "batch_id")), f"masters/{feed}", run)

    def _changes(self, pending: Column, loaded: dict[str, DataFrame], customers: DataFrame,
                 products: DataFrame, terms: DataFrame) -> DataFrame:
        """Pairs of an order and a pending batch that may change its fact rows."""
        pairs = [self.feeds[f].filter(pending).select(parse_int("id_pedido").alias("id_pedido"), "batch_id")
                 for f in TRANSACTION_FEEDS]

        def changed_later(feed: str, key: str, events: DataFrame) -> DataFrame:
            rows = loaded[feed].select(parse_int("id_pedido").alias("id_pedido"), parse_int(key).alias(key),
                                       F.col("batch_id").alias("row_batch"))
            events = events.withColumnRenamed("since", "batch_id").filter(pending)
            return rows.join(events, key).filter(F.col("row_batch") < F.col("batch_id")).select("id_pedido", "batch_id")

        term_ends = terms.select("id_vendedor", F.explode(F.array("since", "until")).alias("since"))
        pairs += [changed_later("pedidos", "id_cliente", customers),
                  changed_later("itens_pedidos", "id_produto", products),
                  changed_later("pedidos", "id_vendedor", term_ends)]
        out = pairs[0]
        for p in pairs[1:]:
            out = out.union(p)
        return out.filter(F.col("id_pedido").isNotNull()).distinct()

    def _fact_as_of(self, changes: DataFrame, loaded: dict[str, DataFrame], customers: DataFrame,
                    products: DataFrame, terms: DataFrame) -> DataFrame:
        """The fact rows of each changed order, as of the batch that changes it and until the next one that does.

        Customers and products are looked up on the rows that arrived, before
        these are repeated for each batch, and everything else meets by order id.
        Seller terms are bounded by reference data and broadcast.
        """
        later = Window.partitionBy("id_pedido").orderBy("batch_id")
        changes = changes.select("id_pedido", F.col("batch_id").alias("as_of"),
                                 F.lead("batch_id", 1, STILL_VALID).over(later).alias("until_batch"))

        def known(rows: DataFrame) -> DataFrame:
            return rows.join(changes.hint("merge"), "id_pedido").filter(F.col("batch_id") <= F.col("as_of"))

        raw = [c for c in loaded["pedidos"].columns if c != "batch_id"]
        headers = loaded["pedidos"].withColumn("_customer", parse_int("id_cliente")).join(
            customers.select(F.col("id_cliente").alias("_customer"), F.col("since").alias("customer_since")), "_customer", "left")
        headers = known(headers.withColumn("_order", parse_int("id_pedido")).select(
            F.col("_order").alias("id_pedido"), "batch_id", F.struct("batch_id", *raw, "customer_since").alias("_row")))
        # The row that the current snapshot would take as of that batch.
        headers = headers.groupBy("id_pedido", "as_of").agg(F.max("_row").alias("_row"))
        orders = headers.select(
            "id_pedido", "as_of", parse_int(F.col("_row.id_cliente")).alias("id_cliente"),
            parse_int(F.col("_row.id_vendedor")).alias("id_vendedor"), parse_date(F.col("_row.data_pedido")).alias("data_pedido"),
            parse_decimal(F.col("_row.valor_total")).alias("valor_total"), F.col("_row.customer_since").alias("customer_since"))
        # Lines of unknown products still count in their order's quantity.
        lines = typed_items(loaded["itens_pedidos"]).join(products.withColumnRenamed("since", "product_since"), "id_produto", "left")
        base = facts.order_line_base(known(lines), orders, known(typed_deliveries(loaded["entregas"])), ["id_pedido", "as_of"],
                                     ["product_since", "until_batch"], ["customer_since"])
        carrier = F.col("transportadora")
        terms = terms.withColumnRenamed("id_vendedor", "seller")
        return (
            base.filter(F.col("data_pedido").isNotNull())
            .filter((F.col("customer_since") <= F.col("as_of")) & (F.col("product_since") <= F.col("as_of")))
            .join(F.broadcast(terms), (F.col("id_vendedor") == F.col("seller")) & (F.col("since") <= F.col("as_of"))
                  & (F.col("as_of") < F.col("until")), "left")
            .select(F.col("id_pedido").alias("numero_pedido"), "id_cliente", "id_produto",
                    F.col("seller").alias("id_vendedor"), "data_pedido", "data_entrega",
                    F.when(carrier != "", carrier).otherwise(UNKNOWN_CARRIER).alias("nome_transportadora"),
                    "quantidade", *facts.line_amount_columns(), facts.freight_share().alias("valor_frete"),
                    facts.lead_time_days().alias("prazo_entrega_dias"), F.col("as_of").alias("batch_id"), "until_batch")
        )

    def _prepare(self, done: int, last: int) -> str:
        """Store what the batches after ``done`` up to ``last`` change; returns the name of the run."""
        run = f"run-{uuid.uuid4().hex}"
        pending = (F.col("batch_id") > done) & (F.col("batch_id") <= last)
        self._store_masters(pending, run)
        masters = {feed: self._stored(f"masters/{feed}", run) for feed in MASTER_FEEDS}
        loaded = {feed: self.feeds[feed].filter(F.col("batch_id") <= last) for feed in TRANSACTION_FEEDS}
        lookups = (first_batches(masters["clientes"], "id_cliente"), first_batches(masters["produtos"], "id_produto"),
                   seller_terms(masters["vendedores"], masters["lojas"], masters["cidades"]))
        self._store(self._changes(pending, loaded, *lookups), "changes", run)
        changes = self.spark.read.parquet(f"{self.root}/changes").filter(F.col("run") == run)
        with dealt_by_order(self.spark, changes.count()):
            self._store(self._fact_as_of(changes, loaded, *lookups), "fact_spans", run)
        return run

    def run(self, max_batches: int | None = None) -> int:
        """Load the pending batches, or the first ``max_batches`` of them; returns how many were committed."""
        pending = self.pending_batches()[:max_batches]
        if pending:
            run = self._prepare(self.committed_batch(), pending[-1])
            for batch in pending:
                self._commit(batch, run)
        return len(pending)

    # results -----------------------------------------------------------------
    def master(self, feed: str) -> DataFrame:
        """Current rows of a master feed as of the last committed batch."""
        return current_by_int_key(self._stored(f"masters/{feed}").drop("run"), FEED_COLUMNS[feed][0])

    def fact(self) -> DataFrame:
        """The fact on natural keys as of the last committed batch (empty before the first)."""
        if self.committed_batch() == 0:
            return self.spark.createDataFrame([], FACT_SCHEMA)
        # What a run committed ends with its last batch; within it, each row tells which batch replaced it.
        ends = self.progress().groupBy("run").agg(F.max("batch_id").alias("last"))
        rows = self.spark.read.parquet(f"{self.root}/fact_spans").join(F.broadcast(ends), "run").filter(
            (F.col("batch_id") <= F.col("last")) & (F.col("until_batch") > F.col("last")))
        runs = [r["run"] for r in ends.orderBy("last").select("run").collect()]
        if len(runs) > 1:
            replaced = self._stored("changes").filter(F.col("run") != runs[0]).groupBy(
                F.col("id_pedido").alias("numero_pedido")).agg(F.max("batch_id").alias("latest"))
            rows = rows.join(replaced, "numero_pedido", "left").filter(F.coalesce("latest", F.lit(0)) <= F.col("last"))
        return rows.select(*facts.NATURAL_FACT_COLUMNS)
