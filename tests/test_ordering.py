import pytest
from pyspark.sql.functions import lit

from signalframe.operators.ordering import Ordered, assign_ids, number_by_id
from tests.support import rows


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where one key covers half the rows and some keys are null."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 7 > 2 THEN id % 11 END AS key"
    return spark.range(2000).selectExpr(
        "id",
        key_expr,
        "pmod(hash(id), 50) AS time",
        "nullif(hash(id, 1) % 9, 0) AS value",
    )


def test_running_aggregates_match_window_functions(lopsided, many_slices):
    ordered = Ordered.of(lopsided, ["key"], ["time", "id"])
    actual = ordered.running(
        sum_before={"total": "value"},
        max_before={"high": "value"},
        sum_all={"size": lit(1)},
    )
    preceding_window = "OVER (PARTITION BY key ORDER BY time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    expected = lopsided.selectExpr(
        "*",
        f"coalesce(sum(value) {preceding_window}, 0) AS a",
        f"max(value) {preceding_window} AS b",
        "count(*) OVER (PARTITION BY key) AS c",
    )
    assert rows(actual.rows) == rows(expected)


def test_hot_key_is_split_into_slices(lopsided, many_slices):
    slice_sizes = (
        Ordered.of(lopsided, ["key"], ["time", "id"]).sliced.groupBy("_slice").count()
    )
    assert max(count for _, count in rows(slice_sizes)) < 400


def test_assign_ids_adds_consecutive_ids_and_preserves_existing_ones(
    spark, many_slices
):
    df = spark.range(300).selectExpr("-id AS rank", "if(id % 3 = 0, id, NULL) AS id")
    ids = [row_id for _, row_id in rows(assign_ids(df, ["rank"], after=2**40))]
    assert [row_id for row_id in ids if row_id > 2**40] == list(
        range(2**40 + 1, 2**40 + 201)
    )
    assert [row_id for row_id in ids if row_id < 2**40] == list(range(297, -1, -3))


@pytest.mark.parametrize("ids", ["id * 37 - 20000", "xxhash64(id)"])
def test_number_by_id_matches_row_number_for_dense_and_sparse_ids(
    spark, many_slices, ids
):
    df = spark.range(3000).selectExpr(f"{ids} AS id", "int(id % 5 > 0) AS key")
    expected = df.selectExpr(
        "id",
        "row_number() OVER (PARTITION BY key ORDER BY id) - 1 AS a",
        "count(*) OVER (PARTITION BY key) AS b",
    )
    assert rows(number_by_id(df, ["key"]), "id", "position", "n_rows") == rows(expected)
