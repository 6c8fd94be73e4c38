"""Keyed stream tables: merging batches, replays and the files that readers touch."""

from pyspark.sql import types as T

from tally.schemas import RETAIL_ORDER_ITEMS, RETAIL_ORDERS
from tally.session import run_folder
from tally.streaming import business
from tally.streaming.business import LAYOUT_ROWS, held_rows
from tally.streaming.tables import COMPACT_EVERY, DeltaTable, UpsertTable

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("v", T.LongType())])


def batch(spark, n):
    return spark.createDataFrame([(k, 100 * n + k) for k in (n % 7, n % 7 + 1, 99)], SCHEMA).coalesce(1)


def test_files_read_stay_level_and_replays_change_nothing(spark):
    out = run_folder(spark, "tests", "stream_tables")
    newest, sums = UpsertTable(f"{out}/newest", ["k"], SCHEMA), DeltaTable(f"{out}/sums", ["k"], SCHEMA)
    last, total, files = {}, {}, []
    for n in range(3 * COMPACT_EVERY + 2):
        for k, v in batch(spark, n).collect():
            last[k], total[k] = v, total.get(k, 0) + v
        # The batches in which a snapshot is due run twice, like every seventh.
        for _ in range(2 if n % 7 == 0 or (n + 1) % COMPACT_EVERY == 0 else 1):
            newest.upsert(batch(spark, n), n)
            sums.add(batch(spark, n), n)
        if n % COMPACT_EVERY in (0, COMPACT_EVERY - 1):
            assert dict(map(tuple, newest.read(spark).collect())) == last
            assert dict(map(tuple, sums.read(spark).collect())) == total
            files.append(len(sums.rows(spark).inputFiles()))
    assert max(files[2:]) <= max(files[:2]) + 8  # a snapshot has at most as many files as a shuffle has partitions
    # A new run of the stream goes on from the stored snapshot.
    again = UpsertTable(f"{out}/newest", ["k"], SCHEMA)
    again.upsert(spark.createDataFrame([(99, -1)], SCHEMA), 3 * COMPACT_EVERY + 2)
    assert dict(map(tuple, again.read(spark).collect())) == last | {99: -1}


def test_table_without_batches_is_empty(spark):
    table = DeltaTable(run_folder(spark, "tests", "no_batches"), ["k"], SCHEMA)
    assert table.read(spark).columns == ["k", "v"] and table.read(spark).collect() == []


def test_workbook_rows_wait_for_title_and_header():
    title, header = LAYOUT_ROWS
    held = {"seen": [], "layout": [], "waiting": []}
    assert held_rows(held, [(7, ["a", "1"]), (title, ["Title"])]) == []
    assert held_rows(held, [(7, ["a", "1"])]) == []  # a copy
    layout = [(title, ["Title"]), (header, ["Head"])]
    assert held_rows(held, [(header, ["Head"]), (8, ["b", "2"])]) == [*layout, (7, ["a", "1"]), (8, ["b", "2"])]
    assert held_rows(held, [(8, ["b", "2"]), (header, ["Head"])]) == []
    assert held_rows(held, [(9, ["c", "3"])]) == [*layout, (9, ["c", "3"])]
    assert held["waiting"] == []


def test_order_totals_add_up_over_batches_with_item_keys_as_only_state(spark, tmp_path):
    products = spark.createDataFrame([(1, 2.0, 5.0)], "product_id long, unit_cost double, unit_price double")
    # The second batch repeats an item and adds one to the same order.
    for k, items in enumerate(([(1, 7, 1, 2)], [(1, 7, 1, 2), (2, 7, 1, 1), (3, 8, 1, 1)])):
        spark.createDataFrame(items, RETAIL_ORDER_ITEMS).coalesce(1).write.parquet(f"{tmp_path}/items/{k}")
        business.run_order_finance(spark, f"{tmp_path}/items/*", products, f"{tmp_path}/out")
    orders = spark.createDataFrame([(7, 1, None), (8, 1, None)], RETAIL_ORDERS)
    got = business.order_finance_table(spark, f"{tmp_path}/out", orders).orderBy("order_id").collect()
    assert [(r.order_id, r.order_revenue, r.order_cost, r.order_margin) for r in got] == [(7, 15.0, 6.0, 9.0), (8, 5.0, 2.0, 3.0)]
    assert [p.name for p in (tmp_path / "out/_checkpoint/state").iterdir()] == ["0"]
