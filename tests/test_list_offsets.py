"""Tests for the integer width of offsets in new posting lists."""

from newsloom.operators import postings


def test_posting_offsets_are_smallint_and_round_trip_through_parquet(spark, tmp_path):
    ids = [0, 1, 2**15 - 1, 2**15, 2**16 - 1, 2**16, 2**32 + 7]
    texts = spark.createDataFrame(
        [(1, n, "은행") for n in ids], "month INT, id BIGINT, text STRING"
    )
    posting_lists = postings.list_postings(texts.coalesce(1))
    assert dict(posting_lists.dtypes)["offsets"] == "array<smallint>"
    posting_lists.write.parquet(str(tmp_path / "lists"))
    stored_rows = (
        spark.read.schema(postings.SCHEMA).parquet(str(tmp_path / "lists")).collect()
    )
    assert (
        sorted(row.first_id + offset for row in stored_rows for offset in row.offsets)
        == ids
    )
