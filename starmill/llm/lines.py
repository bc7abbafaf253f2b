"""Removing lines that repeat an earlier line of the corpus, exactly or nearly. Built-in functions only.

Near repeats are found by a segment-partition join (Li, Deng, Wang and Feng, 2011). A line is indexed by
``max_edits + 1`` segments, of which so many edits leave one intact. Every line probes the indexes of its own
and slightly smaller lengths with the few substrings that could be such a segment. The lines that meet in a
*bucket* are then verified.

Lines made from one template crowd into one bucket. It is partitioned again: what is left of its lines without
the shared segment is still within ``max_edits``, and is now cut where these lines differ from each other.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.corpus import KEY, join_doc_results, with_doc_keys, stored
from starmill.llm.edit_distance import within_edits
from starmill.llm.words import let
from starmill.operators.columns import union_by_name
from starmill.operators.joins import lookup
from starmill.runtime import materialize
from starmill.sizing import shuffle_partitions

_ENTRY_COLUMNS = ["bucket", "size", "index_size", "indexed", "first", "line"]
_NO_PARENT = 2**62


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r"))


def _add_item_ids(rows: DataFrame) -> DataFrame:
    return materialize(rows.withColumn("item", F.monotonically_increasing_id()))


def _get_distinct_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    """(line, first): each line once, with the document and the line number of its first occurrence."""
    return (
        with_doc_keys(docs)
        .select(
            *KEY, F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
        )
        .withColumn("line", _trim_line(F.col("line")))
        .filter(F.length("line") >= min_chars)
        .groupBy("line")
        .agg(F.min(F.struct(*KEY, "line_no")).alias("first"))
    )


def _add_length_and_codes(items: DataFrame) -> DataFrame:
    """Add the ``length`` of ``rest`` and its ``codes``, four bytes a character, so that a substring takes no scan."""
    return items.selectExpr("*", "encode(rest, 'UTF-32') AS codes").selectExpr(
        "*", "int(length(codes) / 4) AS length"
    )


def _segment_evenly(lines: DataFrame, max_edits: int) -> DataFrame:
    """Each line with the ``cuts`` between the segments of every length that it probes. Its own is ``indexed``."""
    parts = max_edits + 1
    return (
        _add_length_and_codes(lines.withColumn("rest", F.col("line")))
        .selectExpr("*", f"explode(sequence(length - {max_edits}, length)) AS scope")
        .selectExpr(
            "*",
            "scope = length AS indexed",
            f"{_NO_PARENT} AS parent_size",
            f"array({', '.join(f'int(bigint(scope) * {part} div {parts})' for part in range(parts + 1))}) AS cuts",
        )
    )


def _segment_by_entropy(items: DataFrame, max_edits: int) -> DataFrame:
    """The items of crowded buckets, with ``cuts`` that give each segment an equal share of the bucket's entropy."""
    whole = Window.partitionBy("scope")
    shares = (
        items.filter("indexed")
        .select("scope", F.posexplode(F.split("rest", "")))
        .groupBy("scope", "pos", "col")
        .count()
        .groupBy("scope", "pos")
        .agg(
            F.expr("ln(pow(sum(count), 2) / sum(pow(count, 2))) + 1e-9").alias(
                "variety"
            )
        )
        .withColumn(
            "through",
            F.sum("variety").over(whole.orderBy("pos")) - F.col("variety") / 2,
        )
        .withColumn(
            "segment",
            F.floor(F.col("through") / F.sum("variety").over(whole) * (max_edits + 1)),
        )
    )
    cuts = F.array(
        *[
            F.count_if(F.col("segment") < part).cast("int")
            for part in range(max_edits + 2)
        ]
    )
    return _add_item_ids(
        lookup(
            items,
            materialize(shares.groupBy("scope").agg(cuts.alias("cuts"))),
            "scope",
            "inner",
        )
    )


def _generate_probes(items: DataFrame, max_edits: int) -> DataFrame:
    """Each item once per ``bucket`` that it enters, with the ``start`` and ``width`` of the substring concerned.

    Some intact segment i has at most i edits before it and ``max_edits`` - i after it, which bounds its shift.
    """
    shifts = ", ".join(
        f"struct({i}, {shift})"
        for i in range(max_edits + 1)
        for shift in range(-i, i + 1)
    )
    return (
        items.selectExpr("*", f"inline(array({shifts})) AS (segment, shift)")
        .filter(f"abs(length - cuts[{max_edits + 1}] - shift) <= {max_edits} - segment")
        .selectExpr(
            "*",
            "cuts[segment] + shift AS start",
            "cuts[segment + 1] - cuts[segment] AS width",
        )
        .filter("start >= 0 AND start + width <= length")
        .withColumn(
            "bucket",
            F.expr(
                "xxhash64(scope, segment, substring(codes, 4 * start + 1, 4 * width))"
            ),
        )
        .withColumn("indexed", F.expr("indexed AND shift = 0"))
    )


def _find_bucket_collisions(
    items: DataFrame, probes_of: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The probes that share their bucket with an indexed segment, with its ``size`` and ``index_size``.

    Most lines meet no other, so only hashes are shuffled by bucket and the texts are fetched afterwards.
    """
    probes = probes_of(items)
    buckets = probes.groupBy("bucket").agg(
        F.count("*").alias("size"), F.count_if("indexed").alias("index_size")
    )
    shared = materialize(buckets.filter("index_size > 0 AND size > 1"))
    entered = materialize(
        probes.select("bucket", "item")
        .join(shared.hint("merge"), "bucket")
        .groupBy("item")
        .agg(
            F.expr(
                "map_from_entries(collect_set(struct(bucket, struct(size, index_size)))) AS entered"
            )
        )
    )
    return materialize(
        probes_of(items.join(entered.hint("merge"), "item"))
        .selectExpr(
            "*",
            "entered[bucket].size AS size",
            "entered[bucket].index_size AS index_size",
        )
        .filter("size IS NOT NULL")
        .selectExpr(
            *_ENTRY_COLUMNS,
            "parent_size",
            "concat(left(rest, start), substring(rest, start + width + 1)) AS rest",
        )
    )


def _build_candidate_buckets(
    lines: DataFrame, max_edits: int, bucket_size: int
) -> DataFrame:
    """Entries of lines in buckets, such that any two lines within ``max_edits`` share one, either being indexed.

    A large bucket is split as long as splitting halves it, which bounds the number of passes.
    """
    crowded = F.expr(f"size > {bucket_size} AND size <= parent_size div 2")
    entries = _find_bucket_collisions(
        lines,
        lambda rows: _generate_probes(_segment_evenly(rows, max_edits), max_edits),
    )
    settled = []
    while not entries.filter(crowded).isEmpty():
        settled.append(entries.filter(~crowded))
        items = entries.filter(crowded).selectExpr(
            "first", "line", "indexed", "rest", "bucket AS scope", "size AS parent_size"
        )
        entries = _find_bucket_collisions(
            _segment_by_entropy(items, max_edits),
            lambda rows: _generate_probes(_add_length_and_codes(rows), max_edits),
        )
    return union_by_name([*settled, entries]).select(*_ENTRY_COLUMNS)


def _near_repeats(entries: DataFrame, max_edits: int, bucket_size: int) -> DataFrame:
    """The ``first`` place of each line that is within ``max_edits`` of an earlier line in one of its buckets.

    No pairs are listed: the search for a line ends at its first partner. A bucket that is still large is cut
    into tiles on both sides, and each pair of tiles may go to another task.
    """

    def tiled(side: DataFrame, own_size: str, other_size: str) -> DataFrame:
        most = F.lit(shuffle_partitions(entries.sparkSession))
        own, other = (
            F.least(F.ceil(F.col(size) / bucket_size), most)
            for size in (own_size, other_size)
        )
        return side.withColumn(
            f"tile_by_{own_size}", F.pmod(F.xxhash64("first"), own)
        ).withColumn(
            f"tile_by_{other_size}", F.explode(F.sequence(F.lit(0), other - 1))
        )

    def following(later: DataFrame, earlier: DataFrame) -> DataFrame:
        cell = [
            F.col(name) == F.col(f"other_{name}")
            for name in ("bucket", "tile_by_size", "tile_by_index_size")
        ]
        close = F.when(
            F.expr("other_first < first"),
            within_edits(F.col("line"), F.col("other_line"), max_edits),
        )
        others = earlier.toDF(*[f"other_{name}" for name in earlier.columns]).hint(
            "merge"
        )
        return later.join(others, [*cell, close], "left_semi").select("first")

    index = tiled(entries.filter("indexed"), "index_size", "size")
    probes = tiled(entries, "size", "index_size")
    return following(probes, index).union(
        following(index, probes.filter("NOT indexed"))
    )


@stored
def _find_lines_to_keep(
    docs: DataFrame,
    max_edits: int,
    min_chars: int,
    min_near_chars: int,
    bucket_size: int,
) -> DataFrame:
    """Per document, the numbers of the compared lines that repeat no earlier one."""
    lines = _add_item_ids(_get_distinct_lines(docs, min_chars))
    entries = _build_candidate_buckets(
        lines.filter(F.length("line") >= min_near_chars), max_edits, bucket_size
    )
    kept = lines.select("first").join(
        _near_repeats(entries, max_edits, bucket_size).hint("merge"), "first", "anti"
    )
    return (
        kept.select("first.*")
        .groupBy(*KEY)
        .agg(F.collect_list("line_no").alias("kept_lines"))
    )


def _remove_duplicate_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 1,
    min_near_chars: int = 20,
    bucket_size: int = 512,
) -> DataFrame:
    def remaining(lines: Column) -> Column:
        short = F.transform(
            lines,
            lambda line, number: F.when(F.length(_trim_line(line)) < min_chars, number),
        )
        numbers = F.concat(F.array_compact(short), F.coalesce("kept_lines", F.array()))
        kept = F.transform(F.sort_array(numbers), lambda number: lines[number])
        return F.struct(F.size(lines).alias("before"), kept.alias("kept"))

    return (
        join_doc_results(
            docs,
            _find_lines_to_keep(
                docs, max_edits, min_chars, min_near_chars, bucket_size
            ),
        )
        .withColumn("lines", let(F.split("text", "\n"), remaining))
        .selectExpr(
            "row",
            "doc_id",
            "if(row.text IS NULL, NULL, array_join(lines.kept, '\\n')) AS text",
            "bigint(lines.before) AS n_lines",
            "bigint(lines.before - size(lines.kept)) AS n_removed",
            "kept_lines IS NULL AND size(lines.kept) < lines.before AS emptied",
        )
    )


def dedup_lines(docs: DataFrame, **options: int) -> DataFrame:
    """(doc_id, text, n_lines, n_removed, emptied): each text without the lines that repeat an earlier line.

    Lines end at line feeds and are compared without the blanks around them. A line goes if an earlier line of
    the input equals it, or is within ``max_edits`` (2) edits and both have ``min_near_chars`` (20) characters.
    Every line of ``min_chars`` (1) characters is compared, so only blank ones always stay. ``emptied`` tells that
    lines went and no compared one is left. ``bucket_size`` (512) does not affect results.

    Null and empty texts come back as they are, as one line. A repeated row is not a copy of itself, so all
    its instances keep the same lines. Null ids, ties between ids and other columns follow the package's rules.
    """
    return _remove_duplicate_lines(docs, **options).drop("row")


def drop_repeated_lines(docs: DataFrame, **options: int) -> DataFrame:
    """The documents that ``dedup_lines`` does not empty, with all their columns and their new text."""
    cleaned = _remove_duplicate_lines(docs, **options).filter("NOT emptied")
    return cleaned.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")
