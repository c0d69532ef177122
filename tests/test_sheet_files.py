"""Tests for the output files of sheet exports. All rows are synthetic."""

from newsloom.sources.exports import read_sheets, write_sheets


def test_sheet_is_single_file_and_readable_after_edit(spark, tmp_path):
    df = spark.createDataFrame(
        [(spec_id, rank, "은행", rank) for spec_id in range(3) for rank in range(2)],
        "spec_id BIGINT, place BIGINT, term STRING, frequency BIGINT",
    )
    write_sheets(df, str(tmp_path), "place", "keywords", "csv")
    sheet_paths = sorted(
        path for folder in tmp_path.glob("spec_id=*") for path in folder.iterdir()
    )
    assert [path.suffix for path in sheet_paths] == [".csv"] * 3

    sheet_paths[0].write_bytes(
        sheet_paths[0].read_bytes().replace("은행".encode(), "보험".encode())
    )
    actual = read_sheets(spark, str(tmp_path), "keywords", "csv").collect()
    expected = [
        (n, "은행" if n else "보험", rank) for n in range(3) for rank in range(2)
    ]
    assert sorted(map(tuple, actual)) == expected
