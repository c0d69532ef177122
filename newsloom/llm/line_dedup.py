"""Line-level deduplication across documents, to remove boilerplate such as licences and menus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from newsloom.llm.expressions import BLANKS, let, lower_ascii, text_or_empty
from newsloom.llm.rows import (
    KEY,
    join_on_row_key,
    with_row_key,
    materialize_lookup,
    store,
)
from newsloom.scratch import release

# Lines are keyed by a 128-bit hash, so collisions are unlikely even with a trillion distinct lines.
_LINE_KEY = ["line_hash", "line_check"]


def _lines() -> Column:
    return split(text_or_empty(), "\n")


def _hashed_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    line = col("line")
    return (
        with_row_key(docs)
        .select(*KEY, "doc_id", posexplode(_lines()).alias("position", "line"))
        .withColumn("line", btrim(line, lit(BLANKS)))
        .filter(length(line) >= min_chars)
        .withColumn("line", lower_ascii(line))
        .withColumns({name: xxhash64(lit(name), line) for name in _LINE_KEY})
        .drop("line")
    )


def _dropped_positions(lines: DataFrame, min_docs: int) -> DataFrame:
    """Return the positions of the lines to drop for each row key.

    To handle skew, both counting stages aggregate before shuffling and the join splits hot keys.
    """
    common_lines = (
        lines.groupBy(*_LINE_KEY)
        .agg(count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("keeper"))
        .filter(col("n_docs") >= min_docs)
    )
    return (
        lines.join(materialize_lookup(common_lines), _LINE_KEY)
        .filter(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(*KEY)
        .agg(sort_array(collect_set("position")).alias("dropped_lines"))
    )


def drop_common_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40
) -> DataFrame:
    """Deduplicate lines, adding ``kept_text``, ``n_lines`` and zero-based ``dropped_lines``.

    Lines are split on line feeds and compared after trimming and ASCII lowercasing. A line with at
    least ``min_chars`` characters that appears under at least ``min_docs`` distinct document IDs is
    dropped from every document except the one with the largest ID, which keeps all occurrences.

    A null or empty text counts as one empty line, and a text with all lines dropped becomes empty.
    Rows with the same ID count as one document. Rows with a null ID are not counted and never keep
    a common line. Texts are not truncated. Existing output columns are overwritten.
    """
    lines = store(_hashed_lines(docs, min_chars))
    annotated_docs = join_on_row_key(docs, _dropped_positions(lines, min_docs))
    release(lines)
    dropped = col("dropped_lines")

    def join_kept_lines(all_lines: Column) -> Column:
        positions = array_except(sequence(lit(0), size(all_lines) - 1), dropped)
        return array_join(
            transform(positions, lambda position: all_lines[position]), "\n"
        )

    return annotated_docs.withColumns(
        {
            "kept_text": when(dropped.isNull(), text_or_empty()).otherwise(
                let(_lines(), join_kept_lines)
            ),
            "n_lines": size(_lines()).cast("bigint"),
            "dropped_lines": coalesce(dropped, array().cast("array<int>")),
        }
    )
