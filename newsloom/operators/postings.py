"""Lists of the texts that hold each *gram*, a pair of adjacent characters, and their use.

Korean terms are found inside words and most have just two syllables, so pairs are the longest grams
that serve them all. A text that contains a term holds all its grams. The lists therefore narrow a
search down to a few candidates without losing a match.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_intersect,
    col,
    collect_list,
    explode,
    flatten,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.scratch import broadcast_if_small, materialize

# A list covers one run of texts, and names them by how far their ids lie after the run's first.
SCHEMA = "month INT, gram STRING, first_id BIGINT, n_articles INT, offsets ARRAY<INT>"
# New lists are shuffled and sorted with offsets half as wide. Parquet stores both kinds alike.
_NEW_POSTINGS_SCHEMA = SCHEMA.replace("ARRAY<INT>", "ARRAY<SMALLINT>")

# More or much longer lists than a query's shortest seldom rule out enough to pay for their reading.
_MOST_LISTS, _MOST_TIMES_LONGER = 3, 8
# A list is copied for each intersection that it is in, so it is in this many at most.
_MAX_INTERSECTIONS = 4
_POINT_BITS, _OFFSET_BITS = 21, 15
_CHARS_PER_RUN = 2**22


def distinct_grams(terms: Column | str) -> Column:
    """The different grams of a list of terms, sorted."""
    each = transform(
        terms, lambda term: regexp_extract_all(term, lit("(?s)(?=(..))."), 1)
    )
    return sort_array(array_distinct(flatten(each)))


def _decode_grams(grams: np.ndarray) -> pa.Array:
    points = np.stack([grams >> _POINT_BITS, grams & 2**_POINT_BITS - 1], axis=1)
    raw = points.astype("<u4").tobytes().decode("utf-32-le").encode()
    starts = np.flatnonzero(np.frombuffer(raw + b" ", np.uint8) & 0xC0 != 0x80)[::2]
    return pa.StringArray.from_buffers(
        len(grams), *map(pa.py_buffer, (starts.astype("<i4"), raw))
    )


def _build_posting_lists(run: pa.RecordBatch) -> dict:
    ids, texts = run["id"].to_numpy(), run["text"]
    points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), "<u4"
    ).astype(np.int64)
    holder = np.repeat(ids - ids.min(), pc.utf8_length(texts).to_numpy())
    pairs = (points[:-1] << _POINT_BITS | points[1:]) << _OFFSET_BITS | holder[1:]
    pairs = np.sort(pairs[holder[:-1] == holder[1:]])
    grams, offsets = np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**_OFFSET_BITS)
    starts = np.flatnonzero(np.diff(grams, prepend=-1))
    bounds = np.append(starts, len(grams)).astype(np.int32)
    return {
        "month": pa.repeat(run["month"][0], len(starts)),
        "gram": _decode_grams(grams[starts]),
        "first_id": np.full(len(starts), ids.min()),
        "n_articles": np.diff(bounds),
        "offsets": pa.ListArray.from_arrays(bounds, offsets),
    }


def list_postings(texts: DataFrame) -> DataFrame:
    """Invert a table of ``month``, unique ``id`` and ``text`` where it lies, without a shuffle.

    Rows that follow each other with close ids share their lists. No list is longer than a batch,
    so a gram that every text holds costs no task more than any other.
    """
    columns = StructType.fromDDL(_NEW_POSTINGS_SCHEMA)
    schema = to_arrow_schema(columns)

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            filled = (
                np.cumsum(pc.utf8_length(batch["text"]).to_numpy()) // _CHARS_PER_RUN
            )
            runs = [
                batch["month"].to_numpy(),
                batch["id"].to_numpy() >> _OFFSET_BITS,
                filled,
            ]
            starts = np.flatnonzero(np.diff(runs).any(axis=0)) + 1
            for start, end in zip([0, *starts], [*starts, len(batch)]):
                yield pa.record_batch(_build_posting_lists(batch[start:end])).cast(
                    schema
                )

    valid = make_valid_utf8("text").alias("text")
    return texts.select("month", "id", valid).mapInArrow(invert, columns)


def _prune_hot_grams(chosen: DataFrame) -> DataFrame:
    """Take the lists that too many rows want out of their ``grams``, which are rarest first.

    A row whose rarest list is one of those keeps just that, and so becomes equal to others like it.
    """
    chosen = materialize(chosen).select(
        "month", "grams", explode("grams").alias("gram")
    )
    popular = (
        chosen.groupBy("month", "gram").count().where(col("count") > _MAX_INTERSECTIONS)
    )
    spare = collect_list(when(col("count").isNull(), col("gram")))
    rarest = col("grams")[0]
    kept = when(array_contains("spare", rarest), sort_array("spare"))
    return (
        chosen.join(broadcast_if_small(popular), ["month", "gram"], "left")
        .groupBy("month", "grams")
        .agg(spare.alias("spare"))
        .select("month", kept.otherwise(array(rarest)).alias("grams"))
        .distinct()
    )


def find_candidate_ids(needs: DataFrame, postings: DataFrame) -> DataFrame:
    """The ``id`` of every text that may hold all ``grams`` of a row of ``needs`` in its ``month``.

    The sizes of the lists are read first, and only the shortest few are then intersected. A need
    thus costs in proportion to its rarest gram, however hot its others are. No list is shuffled
    more than a few times, however many needs have its gram.
    """
    list_key = ["month", "gram"]
    sized = col("sized")
    lists = col("lists")
    wanted = needs.withColumn("gram", explode("grams"))
    asked = broadcast_if_small(wanted.select(*list_key).distinct())
    sizes = (
        postings.join(asked, list_key)
        .groupBy(*list_key)
        .agg(F.sum("n_articles").alias("size"))
    )
    short = F.filter(
        sized, lambda entry: entry["size"] <= _MOST_TIMES_LONGER * sized[0]["size"]
    )
    chosen = (
        wanted.join(sizes, list_key, "left")
        .fillna({"size": 0})
        .groupBy("month", "grams")
        .agg(sort_array(collect_list(struct("size", "gram"))).alias("sized"))
        .select("month", F.slice(short["gram"], 1, _MOST_LISTS).alias("grams"))
        .distinct()
    )
    used = _prune_hot_grams(chosen).withColumn("gram", explode("grams"))
    in_all = aggregate(F.slice(lists, 2, _MOST_LISTS), lists[0], array_intersect)
    return (
        postings.join(broadcast_if_small(used), list_key)
        .select("first_id", "grams", "offsets")
        # With a run's lists in one task, the ids that several of them name are never shuffled.
        .repartition("first_id")
        .groupBy("grams", "first_id")
        .agg(collect_list("offsets").alias("lists"))
        .where(size(lists) == size("grams"))
        .select("first_id", explode(in_all).alias("offset"))
        .distinct()
        .select((col("first_id") + col("offset")).alias("id"))
    )
