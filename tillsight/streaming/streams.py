"""Live views as Structured Streaming queries.

Sources are the shop tables read as file streams. Each query keeps its state
either in Spark's state store (streaming aggregations) or in per-batch output
folders written by ``foreachBatch``. A micro-batch always overwrites its own
``batch_id=<n>`` folder, so a batch retried after a failure writes the same
rows again instead of adding them twice, and a restart from the checkpoint
resumes where the last committed batch ended.

Every ``stream_*`` job runs its query to the end of the available input
(``availableNow``) and returns the final state read back from its output, so a
caller gets the same table whether the input arrived in one batch or many.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillsight.functions import dates as D
from tillsight.functions import json as J
from tillsight.functions import money as M
from tillsight.functions.joins import latest_by
from tillsight.operators import changes as X
from tillsight.operators import ingest as I
from tillsight.operators import ledger as L
from tillsight.session import new_state_dir
from tillsight.sources.tables import SCHEMAS, is_folder, load_table, path_exists, table_path

BATCH_COLUMN = "batch_id"


# ------------------------------------------------------------------ plumbing

def table_stream(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A shop table read as a file stream.

    A table stored as a folder streams its part files, including those that are added later.
    Otherwise ``<name>.parquet`` and numbered files beside it (``<name>-1.parquet``) belong to the
    table, and no others, such as backups."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, table_path(root, name)):
        return reader.parquet(table_path(root, name))
    return reader.option("pathGlobFilter", f"{{{name},{name}-[0-9]*}}.parquet").parquet(root)


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch's rows. Only this stream writes its
    ``batch_id=<n>`` folders, so a replayed batch replaces its own earlier
    attempt and nothing else."""
    df.write.mode("overwrite").parquet(f"{out}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """All batch folders written so far (empty when there are none)."""
    full = f"{schema}, {BATCH_COLUMN} bigint"
    if path_exists(spark, out):
        return spark.read.schema(full).parquet(out)
    return spark.createDataFrame([], full)


def each_message_once(stream: DataFrame) -> DataFrame:
    """The stream without messages (or moves) that were delivered before. The state store holds
    the seqs seen so far, by key, so a micro-batch looks up its own and reads no earlier output."""
    return stream.dropDuplicates(["seq"])


def evaluated_once(handle: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """``handle`` for batches that come out of the state store: it may read its batch many times,
    which is kept meanwhile. Partitions lost with an executor are computed again."""
    def handle_kept(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    return handle_kept


def previous_batches(spark: SparkSession, out: str, schema: str, batch_id: int) -> DataFrame:
    return read_batches(spark, out, schema).filter(F.col(BATCH_COLUMN) < batch_id)


def latest_state(spark: SparkSession, out: str, schema: str, keys: list[str]) -> DataFrame:
    """Per key, the row from the latest batch that updated it."""
    rows = read_batches(spark, out, schema)
    names = T.StructType.fromDDL(schema).fieldNames()
    return latest_by(rows, keys, BATCH_COLUMN).select(*names)


def run(query_writer, checkpoint: str) -> None:
    """Start a stream writer, process all available input, and wait."""
    q = (query_writer.option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


class StreamDirs:
    """Checkpoint and output folders of one stream job."""

    def __init__(self, spark: SparkSession, name: str, base: str | None = None):
        self.base = base or new_state_dir(spark, name)
        self.checkpoint = f"{self.base}/checkpoint"
        self.out = f"{self.base}/out"


# ---------------------------------------------------------- accepted sales

NEW_SALE_SCHEMA = ("seq bigint, transactionid string, customer string, "
                   "total decimal(10,2), datetime timestamp_ntz")


def _sent_sales(messages: DataFrame) -> DataFrame:
    """The fields of addSales messages whose body is an object, with ``ts``."""
    p = F.col("payload")
    return (
        messages.withColumn("payload", J.as_object(J.parse(F.col("body"))))
        .filter(p.isNotNull())
        .select(
            "seq", "ts",
            J.text(J.member(p, "transactionid")).alias("transactionid"),
            J.text(J.member(p, "customer")).alias("customer"),
            M.cents(J.number(J.member(p, "total"))).alias("total"),
            D.shop_wall_time(F.col("ts")).alias("datetime"),
        )
    )


def _stored_ids(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """The transaction ids of stored sales as a stream. Each start of the job adds the ids stored
    since the last one to ``folder``, so every id is streamed into the state once."""
    stored = (load_table(spark, root, "shop_sales").select("transactionid")
              .filter(F.col("transactionid").isNotNull()).distinct())
    if path_exists(spark, folder):
        streamed = spark.read.schema("transactionid string").parquet(folder)
        stored = stored.join(streamed, "transactionid", "left_anti")
    stored.write.mode("append").parquet(folder)
    return spark.readStream.schema("transactionid string").parquet(folder)


def stream_new_sales(spark: SparkSession, root: str, state_dir: str | None = None,
                     source_root: str | None = None, delay: str | None = None) -> DataFrame:
    """Accepted addSales messages, one per transaction id (first seq wins); a null
    transaction id never matches; nothing is dropped for lateness.

    The state store keeps, for each transaction id, the stored sale or message that came
    first. A micro-batch looks up its own ids there and writes the messages that it
    brought first, so it reads neither the stored sales nor earlier output.

    With ``delay`` a watermark on the send instant and ``dropDuplicatesWithinWatermark``
    on the transaction id bound that state to ids seen within ``delay``. A retry later than
    that is accepted again, and within one micro-batch an arbitrary copy is kept.
    """
    if delay is not None:
        return _new_sales_within(spark, root, state_dir, source_root, delay)
    dirs = StreamDirs(spark, "stream-new-sales", state_dir)
    sent = _sent_sales(table_stream(spark, source_root or root, "commands")
                       .filter(F.col("action") == "addSales")).drop("ts")
    stored = _stored_ids(spark, root, f"{dirs.base}/stored")
    # All rows of a micro-batch have one arrival; among them a stored sale, without a seq, is first.
    rows = sent.unionByName(stored, allowMissingColumns=True).withColumn(
        "arrival", F.current_timestamp())
    own_seq = F.when(F.col("transactionid").isNull(), F.col("seq"))
    accepted = (
        rows.groupBy("transactionid", own_seq.alias("own_seq"))
        .agg(F.min(F.struct("arrival", "seq", "customer", "total", "datetime")).alias("first"),
             F.max("arrival").alias("last_arrival"))
        .filter((F.col("first.arrival") == F.col("last_arrival")) & F.col("first.seq").isNotNull())
        .select("first.seq", "transactionid", "first.customer", "first.total", "first.datetime")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, dirs.out, batch_id)

    run(accepted.writeStream.outputMode("update").foreachBatch(handle), dirs.checkpoint)
    return read_batches(spark, dirs.out, NEW_SALE_SCHEMA).drop(BATCH_COLUMN)


# ---------------------------------------------------------- command routing

ROUTED_SCHEMA = "seq bigint, ts timestamp, action string, payload_keys int"


def stream_route_commands(spark: SparkSession, root: str, state_dir: str | None = None,
                          source_root: str | None = None) -> DataFrame:
    """Route the command log, read as a stream, into one typed change table per
    action (``<state>/out/<action>/batch_id=<n>``) and return the routed
    messages (seq, ts, action, payload_keys). A redelivered message is routed once."""
    from tillsight.sources.commands import route_commands

    dirs = StreamDirs(spark, "stream-route-commands", state_dir)
    routed_out = f"{dirs.out}/routed"

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(route_commands(batch), routed_out, batch_id)
        for action, rows in X.typed_changes(batch).items():
            write_batch(rows, f"{dirs.out}/{action}", batch_id)

    stream = each_message_once(table_stream(spark, source_root or root, "commands"))
    run(stream.writeStream.foreachBatch(evaluated_once(handle)), dirs.checkpoint)
    return read_batches(spark, routed_out, ROUTED_SCHEMA).drop(BATCH_COLUMN)


def _new_sales_within(spark: SparkSession, root: str, state_dir: str | None,
                      source_root: str | None, delay: str) -> DataFrame:
    dirs = StreamDirs(spark, "stream-new-sales-within", state_dir)
    stored_ids = (load_table(spark, root, "shop_sales").select("transactionid")
                  .filter(F.col("transactionid").isNotNull()).distinct())
    rows = _sent_sales(table_stream(spark, source_root or root, "commands")
                       .filter(F.col("action") == "addSales")
                       .withWatermark("ts", delay)
                       .dropDuplicatesWithinWatermark(["seq"]))
    # Null ids never match, so they bypass the deduplication.
    keyed = rows.filter(F.col("transactionid").isNotNull()) \
        .dropDuplicatesWithinWatermark(["transactionid"]) \
        .join(stored_ids, "transactionid", "left_anti")
    accepted = keyed.unionByName(rows.filter(F.col("transactionid").isNull()))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("seq", "transactionid", "customer", "total", "datetime"),
                    dirs.out, batch_id)

    run(accepted.writeStream.outputMode("append").foreachBatch(handle), dirs.checkpoint)
    return read_batches(spark, dirs.out, NEW_SALE_SCHEMA).drop(BATCH_COLUMN)


# ----------------------------------------------------------- member totals

MEMBER_TOTALS_SCHEMA = ("id bigint, name string, total_load decimal(20,2), "
                        "coffee decimal(20,2), total_spent decimal(20,2), "
                        "last_spent timestamp_ntz")


def stream_member_totals(spark: SparkSession, root: str, state_dir: str | None = None,
                         source_root: str | None = None) -> DataFrame:
    """Lifetime totals of members with sales, kept current as sales arrive.

    Sales are aggregated per customer name in the state store (update mode);
    each micro-batch's changed names are joined to the members table and
    written, and the final state is the latest row per member.
    """
    dirs = StreamDirs(spark, "stream-member-totals", state_dir)
    members = load_table(spark, root, "members").select("id", "name")
    sales = table_stream(spark, source_root or root, "shop_sales")
    totals = (
        sales.filter(F.col("customer").isNotNull())
        .groupBy("customer")
        .agg(F.sum("computer").alias("total_load"), F.sum("subtotal").alias("coffee"),
             F.max("datetime").alias("last_spent"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.join(members, batch["customer"] == members["name"]).select(
            "id", "name",
            F.col("total_load").cast(M.TOTALS).alias("total_load"),
            F.col("coffee").cast(M.TOTALS).alias("coffee"),
            (F.col("total_load") + F.col("coffee")).cast(M.TOTALS).alias("total_spent"),
            "last_spent",
        )
        write_batch(rows, dirs.out, batch_id)

    run(totals.writeStream.outputMode("update").foreachBatch(handle), dirs.checkpoint)
    return latest_state(spark, dirs.out, MEMBER_TOTALS_SCHEMA, ["id"])


# ------------------------------------------------------------ daily totals

DAILY_SCHEMA = "date date, total_sales decimal(20,2), total_expenses decimal(20,2)"


def stream_daily_totals(spark: SparkSession, root: str, state_dir: str | None = None,
                        source_root: str | None = None, delay: str | None = None) -> DataFrame:
    """Running sales and expense totals per shop day from two streams.

    By default the day is a plain grouping key: no row is dropped for arriving
    late, and the state holds one row per day. With ``delay`` (for example
    ``"2 days"``), rows carry their event instant with a watermark and are
    grouped by the shop-day window as well, so days older than the watermark
    leave the state and rows later than ``delay`` are dropped.
    """
    dirs = StreamDirs(spark, "stream-daily-totals", state_dir)
    src = source_root or root
    sales = table_stream(spark, src, "shop_sales").filter(F.col("datetime").isNotNull()).select(
        D.business_day(F.col("datetime")).alias("date"),
        F.col("total").cast(M.TOTALS).alias("sales"),
        F.lit(None).cast(M.TOTALS).alias("spent"),
    )
    spent = table_stream(spark, src, "expenses").filter(F.col("date").isNotNull()).select(
        "date", F.lit(None).cast(M.TOTALS).alias("sales"),
        F.col("amount").cast(M.TOTALS).alias("spent"),
    )
    rows = sales.unionByName(spent)
    keys = [F.col("date")]
    if delay is not None:
        midnight = F.col("date").cast("timestamp_ntz")
        rows = rows.withColumn("event", D.shop_instant(midnight)).withWatermark("event", delay)
        # A one-day window starting at the shop's midnight (UTC+8, so 16:00 UTC).
        keys.append(F.window("event", "1 day", "1 day", "16 hours"))
    per_day = rows.groupBy(*keys).agg(
        M.total_or_zero(F.col("sales")).alias("total_sales"),
        M.total_or_zero(F.col("spent")).alias("total_expenses"),
    ).select("date", "total_sales", "total_expenses")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, dirs.out, batch_id)

    run(per_day.writeStream.outputMode("update").foreachBatch(handle), dirs.checkpoint)
    return latest_state(spark, dirs.out, DAILY_SCHEMA, ["date"])


# ------------------------------------------------------------ stock levels

MOVE_SCHEMA = "seq bigint, item string, kind string, quantity int, span bigint"
EFFECT_SCHEMA = "item string, span bigint, reset boolean, a bigint, b bigint"
LEVEL_SCHEMA = "item string, stock bigint, low boolean"


def stream_stock_levels(spark: SparkSession, root: str, state_dir: str | None = None,
                        source_root: str | None = None, threshold: int = 50,
                        span: int = L.DEFAULT_CHUNK) -> DataFrame:
    """Current stock and low flag per item, applying moves in seq order.

    Valid moves are stored by spans of ``span`` seqs, with the joint effect of each item's moves in
    a span. A micro-batch works out anew the effects of the spans that it adds moves to, and from
    the effects its items' stock. So a late move is put in its place by reading its own span, not the
    history, and the result is in seq order whatever the arrival order.
    """
    dirs = StreamDirs(spark, "stream-stock-levels", state_dir)
    moves_out, effects_out, levels_out = (f"{dirs.out}/{t}" for t in ("moves", "effects", "levels"))
    opening = L.opening_stock(load_table(spark, root, "inventory"))
    moves = L.validate_moves(table_stream(spark, source_root or root, "stock_moves")).filter(
        F.col("reject_reason").isNull())
    stream = each_message_once(moves).select(
        "seq", "item", "kind", "quantity", F.floor(F.col("seq") / span).alias("span"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        # One number for each span of seqs that the batch reaches.
        spans = [r[0] for r in batch.select("span").distinct().collect()]
        earlier = previous_batches(spark, moves_out, MOVE_SCHEMA, batch_id)
        touched = batch.select(F.col("item").alias("_item"), F.col("span").alias("_span")).distinct()
        again = earlier.filter(F.col("span").isin(spans)).drop(BATCH_COLUMN).join(
            F.broadcast(touched), F.col("item").eqNullSafe(F.col("_item"))
            & (F.col("span") == F.col("_span")), "left_semi")
        batch.write.mode("overwrite").partitionBy("span").parquet(
            f"{moves_out}/{BATCH_COLUMN}={batch_id}")
        write_batch(L.joint_effects(again.unionByName(batch), "span"), effects_out, batch_id)

        effects = read_batches(spark, effects_out, EFFECT_SCHEMA).filter(
            F.col(BATCH_COLUMN) <= batch_id)
        items = touched.select("_item").distinct()
        effects = latest_by(effects.join(items, F.col("item").eqNullSafe(F.col("_item")), "left_semi"),
                            ["item", "span"], BATCH_COLUMN)
        levels = L.stock_from_effects(effects, "span", opening)
        write_batch(levels.withColumn("low", F.col("stock") < threshold), levels_out, batch_id)

    run(stream.writeStream.foreachBatch(evaluated_once(handle)), dirs.checkpoint)
    return latest_state(spark, levels_out, LEVEL_SCHEMA, ["item"])


# ------------------------------------------------------- outstanding credit

ADDED_EXPENSES = "amount decimal(10,2), credit boolean"


def stream_outstanding_credit(spark: SparkSession, root: str, state_dir: str | None = None,
                              source_root: str | None = None) -> DataFrame:
    """Unpaid total and count as addExpenses and payExpense messages arrive.

    A micro-batch writes only what it changes: the expenses that it adds (``out/added``) and the
    payments of stored expenses (``out/settled``). Payments match stored expenses by id and only
    ever clear credit, so what is unpaid are the stored expenses with credit true that no payment
    names and the added ones sent with credit true.
    """
    dirs = StreamDirs(spark, "stream-outstanding-credit", state_dir)
    expenses = load_table(spark, root, "expenses")
    stream = each_message_once(table_stream(spark, source_root or root, "commands").filter(
        F.col("action").isin("addExpenses", "payExpense")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(X.expense_additions(batch), f"{dirs.out}/added", batch_id)
        payments = X.expense_payments(batch)
        write_batch(payments.join(X.keys_among(expenses, payments, "id"), "id", "left_semi"),
                    f"{dirs.out}/settled", batch_id)

    run(stream.writeStream.foreachBatch(evaluated_once(handle)), dirs.checkpoint)
    paid = read_batches(spark, f"{dirs.out}/settled", "id bigint").select("id")
    added = read_batches(spark, f"{dirs.out}/added", ADDED_EXPENSES).filter("credit")
    unpaid = expenses.filter("credit").join(paid, "id", "left_anti").select("amount").unionByName(
        added.select("amount"))
    return unpaid.agg(
        M.total_or_zero(F.col("amount")).alias("total_credit"),
        F.count(F.lit(1)).alias("credit_count"),
    )


# -------------------------------------------------------------- table state

STATE_TABLES = ("shop_sales", "members", "expenses", "products", "foods", "beverage",
                "inventory")

ADDED_SCHEMA = "id bigint, added_seq bigint"

# The actions that can change each table.
TABLE_ACTIONS = {
    "shop_sales": ("addSales", "updateSales", "editSalesLoad"),
    "members": ("addMember",),
    "expenses": ("addExpenses", "payExpense"),
    "products": ("editProduct", "addProductStocks", "addProduct"),
    "foods": ("editFood", "addFoodStock", "addFood"),
    "beverage": ("editBeverage", "addBeverageStock", "addBeverage"),
    "inventory": ("addStock", "addInventory"),
}
CATALOG_TABLE = {"product": "products", "food": "foods", "beverage": "beverage",
                 "inventory": "inventory"}


def apply_commands(tables: dict[str, DataFrame], commands: DataFrame,
                   touched: set[str] | None = None, added: dict[str, DataFrame] | None = None,
                   tops: dict[str, int] | None = None
                   ) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Apply one batch of commands to table snapshots.

    Returns the next snapshots of the tables in ``touched`` (all state tables by default), and the
    rows that the batch adds to them (``id``, ``added_seq``). An edit reaches the rows that were
    there when it was sent, however the log is cut into batches: ``added`` holds the rows of earlier
    batches, and ``tops`` each table's highest id before the first.
    """
    touched = set(STATE_TABLES) if touched is None else touched
    added, tops = added or {}, tops or {}
    out, new = {}, {}

    def grown(name: str, rows: DataFrame) -> DataFrame:
        """The table with the batch's new rows, which are noted in ``new``. They are stored first,
        as the table, its edits and the note all read them."""
        rows = X.with_new_ids(tables[name], rows, top=tops.get(name)).checkpoint()
        new[name] = rows.select("id", F.col("seq").alias("added_seq"))
        added[name] = new[name].unionByName(added[name]) if name in added else new[name]
        return X.append_rows(tables[name], rows, name)

    if "shop_sales" in touched:
        sales = I.new_sales(I.parse_sale_payloads(commands), tables["shop_sales"])
        sales = grown("shop_sales", sales)
        out["shop_sales"], _ = X.amend_sales_in_order(sales, commands, added["shop_sales"])
    if "members" in touched:
        valid = X.member_additions(commands).filter(F.col("reject_reason").isNull())
        out["members"] = grown("members", X.new_members(valid, tables["members"]))
    if "expenses" in touched:
        expenses = grown("expenses", X.expense_additions(commands))
        settled, _ = X.settle_expenses(expenses, commands, added["expenses"])
        out["expenses"] = settled.drop("paid")
    catalog = {"products", "foods", "beverage", "inventory"} & touched
    if catalog:
        additions = X.catalog_additions(commands).filter(
            F.col("reject_reason").isNull()).checkpoint()
        items = {name: grown(name, additions.filter(F.col("kind") == kind).withColumn(
            "created_at", F.col("ts").cast("timestamp_ntz"))) for kind, name in CATALOG_TABLE.items()}
        nxt = X.change_catalog(commands, items["products"], items["foods"], items["beverage"],
                               items["inventory"], added=added)
        out.update({name: nxt[name] for name in catalog})
    return out, {name: rows for name, rows in new.items() if name in touched}


def stream_table_state(spark: SparkSession, root: str, state_dir: str | None = None,
                       source_root: str | None = None) -> DataFrame:
    """Keep sales, members, expenses and catalog tables current from the command
    log, starting from the stored snapshots. Each micro-batch writes the next
    snapshot of the tables its actions touch to its own batch folder; the
    others keep their latest folder. Returns one row per table with its final
    row count."""
    dirs = StreamDirs(spark, "stream-table-state", state_dir)
    initial = {name: load_table(spark, root, name) for name in STATE_TABLES}
    tops = {name: df.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
            for name, df in initial.items()}

    def current(name: str, batch_id: int) -> DataFrame:
        path = f"{dirs.out}/{name}"
        schema = SCHEMAS[name].simpleString()[len("struct<"):-1].replace(":", " ")
        done = read_batches(spark, path, schema)
        last = done.filter(F.col(BATCH_COLUMN) < batch_id).agg(F.max(BATCH_COLUMN)).first()[0]
        if last is None:
            return initial[name]
        return done.filter(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The distinct actions of a batch: at most one row per known action.
        actions = {r[0] for r in batch.select("action").distinct().collect()}
        touched = {name for name, acts in TABLE_ACTIONS.items() if actions & set(acts)}
        if not touched:
            return
        tables = {name: current(name, batch_id) for name in STATE_TABLES}
        added = {name: previous_batches(spark, f"{dirs.base}/added/{name}", ADDED_SCHEMA,
                                        batch_id).drop(BATCH_COLUMN) for name in STATE_TABLES}
        nxt, new = apply_commands(tables, batch, touched, added, tops)
        for name, df in nxt.items():
            write_batch(df.select(*SCHEMAS[name].fieldNames()), f"{dirs.out}/{name}", batch_id)
            write_batch(new[name], f"{dirs.base}/added/{name}", batch_id)

    stream = each_message_once(table_stream(spark, source_root or root, "commands"))
    run(stream.writeStream.foreachBatch(evaluated_once(handle)), dirs.checkpoint)
    counts = None
    for name in STATE_TABLES:
        one = current(name, 1 << 62).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        counts = one if counts is None else counts.unionByName(one)
    return counts
