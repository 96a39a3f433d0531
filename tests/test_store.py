"""Stored tables: switching versions, rewriting touched buckets only, histories and baskets."""

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartwheel.functions import row_digest
from cartwheel.operators import baskets, history
from cartwheel.plans import silver
from cartwheel.sources.store import VersionedTable, read_table, replace_table, save_table


def ids(df):
    return sorted(r.id for r in df.select("id").collect())


def test_a_stopped_write_leaves_the_old_version(spark, tmp_path):
    root = str(tmp_path / "table")
    assert VersionedTable(spark, root).current() is None
    with pytest.raises(FileNotFoundError):
        read_table(spark, root)
    assert ids(replace_table(spark.range(3), root)) == [0, 1, 2]
    broken = spark.range(9).withColumn("id", F.when(F.col("id") == 8, F.raise_error(F.lit("stop")).cast("long")).otherwise(0))
    with pytest.raises(Exception, match="stop"):
        replace_table(broken, root)
    assert ids(read_table(spark, root)) == [0, 1, 2]
    # the folder of the stopped run can go; those of the latest two versions can't
    assert len(VersionedTable(spark, root).unused_folders()) == 1
    assert ids(replace_table(read_table(spark, root).where("id > 0"), root)) == [1, 2]
    assert len(VersionedTable(spark, root).unused_folders()) == 1


def test_catalog_table_follows_its_newest_version(spark, tmp_path):
    root = str(tmp_path / "t")
    for df in (spark.range(2), spark.range(5), spark.range(1).withColumn("name", F.lit("a"))):
        stored = save_table(df, "stored_ids", root)
        assert sorted(stored.collect()) == sorted(df.collect()) == sorted(spark.table("stored_ids").collect())
    spark.sql("DROP TABLE stored_ids")


def test_cleaned_tables_and_exports_are_replaced_in_place(spark, tmp_path, sf0001):
    first = silver.clean_customers(spark, sf0001)
    second = silver.clean_customers(spark, sf0001)
    folder = lambda df: df.inputFiles()[0].rsplit("/", 2)[0]
    assert folder(first) == folder(second) and sorted(first.collect(), key=str) == sorted(second.collect(), key=str)
    counts = silver.export_clean_csv_to(spark, sf0001, str(tmp_path)).collect()
    assert silver.export_clean_csv_to(spark, sf0001, str(tmp_path)).collect() == counts
    location = VersionedTable(spark, f"{tmp_path}/customers").location()
    assert spark.read.option("header", True).csv(location).columns == first.columns


def test_row_digest_tells_rows_apart_like_drop_duplicates(spark):
    rows = [(None, "a", 1.0), ("a", None, 1.0), ("", "a", 1.0), ("a", "", 1.0), ("1:a", "", 0.0), ("1:a", "", -0.0), (None, None, None)]
    df = spark.createDataFrame(rows + rows, "x string, y string, z double")
    assert df.select(row_digest(df)).distinct().count() == df.dropDuplicates().count() == 6


CUSTOMERS = (
    "customer_id long, name string, email string, country string, age long, signup_date string, "
    "marketing_opt_in boolean, ingestion_timestamp timestamp_ntz"
)


def random_customers(seed, rows):
    rng = random.Random(seed)
    start = dt.datetime(2025, 1, 1, 2)
    return [
        (
            rng.randint(1, 9),
            rng.choice(["Ann", "ann", None]),
            rng.choice(["a@x.org", None]),
            "US",
            rng.choice([30, None]),
            "2024-01-01",
            rng.choice([True, False, None]) if seed % 2 else None,
            start + dt.timedelta(days=rng.randint(0, 9), hours=rng.randint(0, 2)),
        )
        for _ in range(rows)
    ]


def brute_force_history(rows):
    """Replay each customer's states one after another."""
    lowest_null = lambda state: tuple((v is not None, v if v is not None else 0) for v in state)
    states = {}
    for i, name, email, country, age, signup, opt_in, time in rows:
        state = (email, name, country, age, signup, opt_in)
        states.setdefault(i, {}).setdefault(time, []).append(state)
    out = []
    for i, by_time in states.items():
        versions = []
        for time in sorted(by_time):
            state = max(by_time[time], key=lowest_null)
            if not versions or versions[-1][1] != state:
                versions.append((time, state))
        ends = [time for time, _ in versions[1:]] + [None]
        out += [(i, s[1], s[0], *s[2:], t, end, end is None) for (t, s), end in zip(versions, ends)]
    return sorted(out, key=str)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_customer_history_is_the_same_by_day_at_once_and_with_late_rows(spark, tmp_path, seed):
    rows = random_customers(seed, 80)
    frame = lambda some: spark.createDataFrame(some, CUSTOMERS)
    result = lambda df: sorted(map(tuple, df.collect()), key=str)
    expected = brute_force_history(rows)
    assert result(history.apply_customer_loads(spark, frame(rows + rows[:9]), str(tmp_path / "once"))) == expected
    assert result(history.apply_customer_loads(spark, frame(rows), str(tmp_path / "days"), loads_per_commit=4)) == expected
    # rows that turn up in loads that are applied already
    late = str(tmp_path / "late")
    history.apply_customer_loads(spark, frame(rows[:60]), late)
    assert result(history.apply_customer_loads(spark, frame(rows), late, loads_per_commit=4)) == expected
    version = VersionedTable(spark, late).last_commit()["version"]
    assert result(history.apply_customer_loads(spark, frame(rows), late)) == expected
    assert VersionedTable(spark, late).last_commit()["version"] == version


def test_history_of_no_customers_is_empty(spark, tmp_path):
    assert history.apply_customer_loads(spark, spark.createDataFrame([], CUSTOMERS), str(tmp_path)).count() == 0


@pytest.mark.parametrize("part_size", [3, 1000])
def test_product_pairs_with_large_baskets_in_parts(spark, part_size):
    rng = random.Random(5)
    lines = [(o, rng.randint(1, 30)) for o in range(25) for _ in range(rng.choice([1, 3, 40]))]
    lines += [(None, 1), (1, None), (None, None)]
    shopping = {}
    for order, product in lines:
        if order is not None and product is not None:
            shopping.setdefault(order, set()).add(product)
    together, sold = {}, {}
    for basket in shopping.values():
        for product in basket:
            sold[product] = sold.get(product, 0) + 1
        for pair in combinations(sorted(basket), 2):
            together[pair] = together.get(pair, 0) + 1
    items = spark.createDataFrame(lines, "order_id long, product_id long")
    got = {(r.product_a, r.product_b): (r.orders_together, r.lift) for r in baskets.product_pairs(items, part_size).collect()}
    assert got == {
        (a, b): (n, pytest.approx(n * len(shopping) / (sold[a] * sold[b]), rel=1e-12)) for (a, b), n in together.items()
    }
    assert baskets.product_pairs(items.limit(0), part_size).count() == 0
