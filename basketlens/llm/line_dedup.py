"""Repeated runs of lines: the first copy in the corpus stays, later copies are deleted.

The corpus is a sequence of lines. Its suffixes are ranked by distributed prefix doubling:
lines are numbered in sorted order, then pairs of neighbouring ranks, which order the suffixes
by 2, 4, 8, ... lines. Suffixes of equal rank form an interval of the suffix array whose common
prefix has that many lines at least. A common prefix of any other length is named by two
overlapping ones of the largest power of two below it. Suffixes alone in their interval repeat
nothing and leave the ranking, so that each round handles repeated text only.

Doubling ends where a run must have ``min_words`` words: every longer repeated run is a union
of the shortest such runs that start or end at its lines, and is deleted as one range.

All steps are DataFrame operations; texts are shuffled once, to apply the deletions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlens.llm.storage import Scratch, documents

MIN_WORDS = 50


def _text_key() -> F.Column:
    return F.xxhash64(F.col("text"))


def _line_sequence(docs: DataFrame) -> DataFrame:
    """One row per line with words: row_id, doc_id, text_key, at, line_no, id, check, words.

    ``at`` counts lines with words only. Lines are equal if both of their hashes are.
    """
    # Numbered before the lines are, so that a row's lines share its number.
    rows = docs.where("text is not null").withColumn("row_id", F.monotonically_increasing_id())
    numbered = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("line_no"), line.alias("line")))
    with_words = F.filter(numbered, lambda entry: entry["line"].rlike("[^\\x20\\x09-\\x0D]"))
    lines = rows.select("row_id", "doc_id", _text_key().alias("text_key"), F.posexplode(with_words).alias("at", "entry"))
    line = F.col("entry.line")
    words = F.size(F.split(F.trim(F.regexp_replace(line, "[\\t\\r\\x0B\\f]", " ")), " +"))
    return lines.select(
        "row_id",
        "doc_id",
        "text_key",
        "at",
        "entry.line_no",
        F.xxhash64(line).alias("id"),
        F.xxhash64(F.lit(1), line).alias("check"),
        words.cast("long").alias("words"),
    )


def _ranks(suffixes: DataFrame, keys: list[str], name: str, scratch: Scratch) -> DataFrame:
    """The keys that occur more than once, numbered in their order over the whole corpus."""
    repeated = suffixes.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(*keys)
    return scratch.store(repeated.orderBy(*keys).withColumn(name, F.monotonically_increasing_id()))


def _repeated_stretches(sequence: DataFrame, min_words: int, scratch: Scratch) -> DataFrame:
    """Lines that occur more than once, with their rank ``rank1``, in stretches without any other line.

    A repeated run never leaves its stretch; stretches of fewer than ``min_words`` words are left out.
    """
    lines = sequence.join(_ranks(sequence, ["id", "check"], "rank1", scratch), ["id", "check"]).drop("id", "check")
    in_row = Window.partitionBy("row_id").orderBy("at")
    stretch = Window.partitionBy("row_id", "stretch")
    return (
        lines.withColumn("stretch", F.col("at") - F.row_number().over(in_row))
        .withColumn("stretch_words", F.sum("words").over(stretch))
        .where(F.col("stretch_words") >= min_words)
        .drop("stretch_words")
    )


def _ranked_suffixes(sequence: DataFrame, min_words: int, scratch: Scratch) -> tuple[DataFrame, list[int]]:
    """The suffixes at all repeated lines with their ranks by 1, 2, 4, ... lines, and these sizes.

    A rank is null where the suffix shares that many lines with no other.
    """
    suffixes, sizes = scratch.store(_repeated_stretches(sequence, min_words, scratch)), [1]
    following = Window.partitionBy("row_id", "stretch").orderBy("at")
    while sizes[-1] * 2 <= min_words:
        size = sizes[-1]
        rank, longer = f"rank{size}", f"rank{size * 2}"
        following_rank = F.lead(rank, size).over(following)
        # Suffixes that can't repeat get numbers of their own, below all ranks, so that they don't meet in one task.
        pair = F.when(F.col(rank).isNotNull() & F.col("second").isNotNull(), F.col(rank)).otherwise(-1 - F.col("row_id"))
        paired = suffixes.withColumn("second", following_rank).withColumn("first", pair).fillna(-1, ["second"])
        ranks = _ranks(paired.where("first >= 0"), ["first", "second"], longer, scratch)
        if ranks.isEmpty():
            break
        suffixes = scratch.store(paired.join(ranks, ["first", "second"], "left").drop("first", "second"))
        sizes.append(size * 2)
    return suffixes, sizes


def _shortest_runs(suffixes: DataFrame, sizes: list[int], min_words: int) -> DataFrame:
    """The shortest run of at least ``min_words`` words from each line on, and up to each line.

    Returns doc_id, text_key, first_line, last_line and the run's name (its number of lines and
    two ranks). Runs that share their lines with no other are left out.
    """
    rows = Window.partitionBy("row_id", "stretch").orderBy("at")
    ids = {size: F.col(f"rank{size}") for size in sizes}
    frame = suffixes.withColumn("through", F.sum("words").over(rows)).withColumn("before", F.col("through") - F.col("words"))
    # A line has a word at least, so these frames hold min_words lines at most.
    onward = Window.partitionBy("row_id", "stretch").orderBy("before").rangeBetween(0, min_words - 1)
    back = Window.partitionBy("row_id", "stretch").orderBy("through").rangeBetween(1 - min_words, 0)
    frame = frame.withColumns(
        {
            "n_on": F.count(F.lit(1)).over(onward),
            "last_on": F.max("line_no").over(onward),
            "n_back": F.count(F.lit(1)).over(back),
            "first_back": F.min("line_no").over(back),
            "reach": F.max("through").over(onward),
        }
    )

    def chosen(count: str, pick) -> F.Column:
        """The value of ``pick`` for the row's own number of lines, up to which runs can repeat."""
        longest = min(min_words, sizes[-1] * 2 - 1)
        return F.coalesce(*[F.when(F.col(count) == lines, pick(lines, 1 << (lines.bit_length() - 1))) for lines in range(1, longest + 1)])

    frame = frame.withColumns(
        {
            "left_on": chosen("n_on", lambda lines, part: ids[part]),
            "right_on": chosen("n_on", lambda lines, part: F.lead(ids[part], lines - part).over(rows)),
            "left_back": chosen("n_back", lambda lines, part: F.lag(ids[part], lines - 1).over(rows)),
            "right_back": chosen("n_back", lambda lines, part: F.lag(ids[part], part - 1).over(rows)),
        }
    )

    def run(complete: F.Column, *columns: str) -> F.Column:
        names = ("first_line", "last_line", "lines", "left", "right")
        return F.when(complete, F.struct(*[F.col(c).alias(n) for c, n in zip(columns, names)]))

    both = F.array(
        run(F.col("reach") >= F.col("before") + min_words, "line_no", "last_on", "n_on", "left_on", "right_on"),
        run(F.col("through") >= min_words, "first_back", "line_no", "n_back", "left_back", "right_back"),
    )
    runs = frame.select("doc_id", "text_key", F.explode(F.array_distinct(both)).alias("run"))
    return runs.where("run.left is not null and run.right is not null").select("doc_id", "text_key", "run.*")


def _later_copies(runs: DataFrame, scratch: Scratch) -> DataFrame:
    """Runs that occur earlier in the corpus, in the order of doc_id and line (null ids last).

    A copy that overlaps the first one, as in a text that repeats one line, loses the lines
    they share, so that the first copy stays whole.
    """
    name = ["lines", "left", "right"]
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "first_line", "last_line")
    first = runs.groupBy(*name).agg(F.min(place).alias("first_place"), F.max(place).alias("last_place"))
    repeated = scratch.store(first.where("first_place < last_place").drop("last_place"))
    later = runs.join(repeated, name).where(place > F.col("first_place"))
    same = F.col("doc_id").eqNullSafe(F.col("first_place.doc_id")) & (F.col("text_key") == F.col("first_place.text_key"))
    begin = F.when(same, F.greatest("first_line", F.col("first_place.last_line") + 1)).otherwise(F.col("first_line"))
    return later.select("doc_id", "text_key", begin.alias("first_line"), "last_line").where("first_line <= last_line")


def repeated_line_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Line ranges to delete: one row per document with any, with its sorted disjoint ranges.

    Returns doc_id, text_key (hash of the text) and ranges (first and last line, from 0).
    """
    scratch = Scratch(docs.sparkSession, "line-dedup")
    suffixes, sizes = _ranked_suffixes(scratch.store(_line_sequence(docs)), min_words, scratch)
    runs = scratch.store(_shortest_runs(suffixes, sizes, min_words))
    later = _later_copies(runs, scratch).distinct()
    order = Window.partitionBy("doc_id", "text_key").orderBy("first_line", "last_line")
    reached = F.max("last_line").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(F.col("first_line") <= reached + 1, 0).otherwise(1)
    merged = (
        later.withColumn("begins", begins)
        .withColumn("range", F.sum("begins").over(order))
        .groupBy("doc_id", "text_key", "range")
        .agg(F.min("first_line").alias("first_line"), F.max("last_line").alias("last_line"))
    )
    return merged.groupBy("doc_id", "text_key").agg(
        F.sort_array(F.collect_list(F.struct("first_line", "last_line"))).alias("ranges")
    )


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Delete later copies of line runs of ``min_words`` words or more.

    Lines are equal when all their characters are; blank lines neither count nor break a
    run; those within the ``min_words`` words go with them, others may stay. "Later" follows doc_id, then line number; rows with a null doc_id
    come last. Returns every input row with all its columns, text without the deleted
    lines, and the new column lines_removed. A text whose lines are all later copies
    becomes empty. A null text stays null. Rows that repeat a doc_id with the same text
    are one document and keep or lose the same lines.
    """
    if "lines_removed" in docs.columns:
        docs = docs.drop("lines_removed")
    columns = docs.columns
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranges = repeated_line_runs(texts, min_words).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"), F.col("ranges").alias("_ranges")
    )
    # All other columns travel as one, so that none clashes with those added here.
    others = F.struct(*[F.col(f"`{c}`") for c in columns if c != "text"]).alias("others")
    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", others).join(
        ranges, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (_text_key() == F.col("_text_key")), "left"
    )
    # What stays is the stretch before each deleted range and the one after the last.
    kept = F.expr(
        """flatten(transform(sequence(0, size(_ranges)), i -> slice(split(text, '\n'),
               if(i = 0, 0, _ranges[greatest(i, 1) - 1].last_line + 1) + 1,
               if(i = size(_ranges), size(split(text, '\n')), _ranges[least(i, size(_ranges) - 1)].first_line)
                 - if(i = 0, 0, _ranges[greatest(i, 1) - 1].last_line + 1))))"""
    )
    removed = F.expr("aggregate(_ranges, 0, (n, r) -> n + r.last_line - r.first_line + 1)")
    return joined.select(
        *[
            F.when(F.col("_ranges").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text")
            if c == "text"
            else F.col("others").getField(c).alias(c)
            for c in columns
        ],
        F.coalesce(removed, F.lit(0)).alias("lines_removed"),
    )


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table without later copies of long line runs."""
    return drop_repeated_lines(documents(spark, data_dir))
