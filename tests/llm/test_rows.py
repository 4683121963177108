"""Test input row preparation and passthrough columns."""

from starsift.llm.rows import pack_passthrough, prepare_documents, unpack_passthrough
from tests.helpers import assert_same_rows, create_df


def test_drops_null_ids_and_keeps_max_row_per_id(spark):
    rows = [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    assert_same_rows(
        prepare_documents(create_df(spark, rows, "doc_id int, text string")),
        [(1, "b"), (2, None)],
    )


def test_skips_shuffle_when_ids_are_valid(spark, small_folder):
    prepared_df = prepare_documents(
        spark.read.parquet(f"{small_folder}/documents.parquet")
    )
    assert "Exchange" not in prepared_df._jdf.queryExecution().executedPlan().toString()


def test_restores_passthrough_columns_unless_names_collide(spark):
    df = create_df(
        spark, [(1, "a", "x", 5)], "doc_id int, text string, carried string, n int"
    )
    columns = ["carried", "text", "n"]
    result_df = unpack_passthrough(
        prepare_documents(df, pack_passthrough(columns)), columns
    )
    assert result_df.first().asDict() == {
        "doc_id": 1,
        "text": "a",
        "carried": "x",
        "n": 5,
    }
