"""Tests for shuffles and deduplication in text index loads, using synthetic articles."""

from newsloom.sources.tables import read_table
from newsloom.sources.text_index import TextIndex
from tests.support.builders import article
from tests.support.tables import write_tables
from tests.support.traffic import get_shuffled_columns, written_frames


def articles(spark, data_dir, rows: list[dict]):
    return read_table(spark, write_tables(data_dir, articles=rows), "articles")


def test_each_load_shuffles_text_once(spark, tmp_path):
    index = TextIndex(spark, str(tmp_path / "index"))
    for n_articles in (10, 20):
        rows = [article(seq, title="은행 횡령") for seq in range(n_articles)] * 3
        with written_frames() as frames:
            assert index.add(articles(spark, tmp_path / str(n_articles), rows)) == 10
        (text_df,) = (df for df in frames if "text" in df.columns)
        assert len(get_shuffled_columns(text_df)) == 1
        assert {row.n_articles for row in index.gram_counts("load").collect()} == {
            n_articles
        }


def test_duplicate_key_with_different_dates_is_indexed_once(spark, tmp_path):
    index = TextIndex(spark, str(tmp_path / "index"))
    rows = [
        article(1, title="은행", info_spans=[day])
        for day in ("2023.01.05.", "2023.06.05.")
    ]
    assert index.add(articles(spark, tmp_path / "data", rows).repartition(2)) == 1
    assert [row.n_articles for row in index.gram_counts("load").collect()] == [1, 1]
