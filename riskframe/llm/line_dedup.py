"""Corpus-wide deduplication of lines and runs of lines, such as licences, menus and quoted emails.

Every line that occurs more than once gets an id. Unique lines cannot be part of a repeat, so they split each
document into candidate runs of ids. A suffix array over those candidates finds all repeated runs at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from riskframe.llm.documents import annotate_documents, select_keyed_texts, let
from riskframe.llm.groups import (
    with_ordered_id,
    disable_broadcast,
    with_group_aggregates,
)
from riskframe.llm.suffix_array import repeats, build_suffix_array
from riskframe.llm.workspace import Store, materialize, workspace

_TRIM_CHARS = " \t\r\f\v"


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return each non-blank line's index among non-blank lines (``place``), original ``line_no`` and 128-bit hash."""
    numbered_lines = transform(
        split("text", "\n"),
        lambda line, i: struct(
            i.alias("no"), btrim(line, lit(_TRIM_CHARS)).alias("text")
        ),
    )
    non_blank = posexplode(
        F.filter(numbered_lines, lambda line: line["text"] != "")
    ).alias("place", "line")
    hash_exprs = "xxhash64(line.text) as high", "xxhash64(1, line.text) as low"
    return (
        select_keyed_texts(documents)
        .select("doc", non_blank)
        .selectExpr("doc", "place", "line.no as line_no", *hash_exprs)
    )


def _find_candidate_runs(
    documents: DataFrame, min_lines: int, store: Store
) -> DataFrame:
    """Return runs of repeated lines, numbered in corpus order, with their ``doc``, ``symbols`` and ``line_nos``."""
    hash_cols = ["high", "low"]
    repeated_lines = with_group_aggregates(
        store(_hash_lines(documents)),
        hash_cols,
        ["doc", "place"],
        count("*").alias("copies"),
        then=lambda lines: with_ordered_id(
            lines.filter("copies > 1"), hash_cols, "symbol"
        ),
    )
    candidate_runs = (
        repeated_lines.groupBy("doc")
        .agg(
            sort_array(collect_set(struct("place", "line_no", "symbol"))).alias("lines")
        )
        .select("doc", posexplode("lines").alias("seen", "line"))
        .groupBy("doc", (col("line.place") - col("seen")).alias("single_lines_before"))
        .agg(sort_array(collect_list("line")).alias("lines"))
        .filter(size("lines") >= min_lines)
        .selectExpr(
            "doc",
            "single_lines_before",
            "lines.symbol as symbols",
            "lines.line_no as line_nos",
        )
    )
    return store(
        with_ordered_id(candidate_runs, ["doc", "single_lines_before"], "sequence")
    )


def find_repeated_line_runs(documents: DataFrame, min_lines: int = 1) -> DataFrame:
    """Find maximal runs of lines that duplicate earlier ones: ``doc`` and zero-based ``first_line`` and ``last_line``."""
    if min_lines < 1:
        raise ValueError("A run has at least one line")
    with workspace(documents.sparkSession) as store:
        candidate_runs = _find_candidate_runs(documents, min_lines, store)
        matches = repeats(build_suffix_array(candidate_runs, store), min_lines, store)
        duplicates = matches.filter(
            "sequence != first.sequence or offset != first.offset"
        )
        window = Window.partitionBy("sequence").orderBy("offset")
        end = col("offset") + col("length")
        prev_max_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        merged_intervals = (
            duplicates.withColumn("apart", col("offset") > prev_max_end)
            .withColumn("run_no", count_if("apart").over(window))
            .groupBy("sequence", "run_no")
            .agg(F.min("offset").alias("start"), F.max(end).alias("stop"))
        )
        runs = merged_intervals.join(disable_broadcast(candidate_runs), "sequence")
        return materialize(
            runs.selectExpr(
                "doc",
                "line_nos[start] as first_line",
                "line_nos[stop - 1] as last_line",
            )
        )


def remove_repeated_lines(documents: DataFrame, min_lines: int = 1) -> DataFrame:
    """Remove every run of at least ``min_lines`` lines that also starts at an earlier position in the corpus.

    Earlier means in an earlier document or earlier in the same one; the first occurrence is kept. Lines are
    split on line feeds and trimmed before comparison. Blank lines neither count towards nor interrupt a run,
    and are removed only when they fall inside a removed run.

    Returns every row with ``text`` rewritten, ``removed_runs`` (``first_line`` and ``last_line`` structs) and
    the ``removed_lines`` total. Null and empty texts are unchanged, and a fully duplicated text becomes empty.
    Duplicate rows are treated as one document, not as copies of each other. Null ids, ties, other columns and
    empty tables follow the package conventions.
    """
    runs = sort_array(collect_list(struct("first_line", "last_line"))).alias("runs")

    def build_columns(annotations: Column) -> dict[str, Column]:
        removed_runs = coalesce(annotations["runs"], array())
        removed_indices = flatten(
            transform(
                removed_runs, lambda run: sequence(run["first_line"], run["last_line"])
            )
        )

        def join_remaining_lines(lines: Column) -> Column:
            remaining_indices = array_except(
                sequence(lit(0), size(lines) - 1), removed_indices
            )
            return array_join(transform(remaining_indices, lambda i: lines[i]), "\n")

        text = when(annotations.isNull(), col("text")).otherwise(
            let(split("text", "\n"), join_remaining_lines)
        )
        return {
            "text": text,
            "removed_lines": size(removed_indices),
            "removed_runs": removed_runs,
        }

    return annotate_documents(
        documents,
        find_repeated_line_runs(documents, min_lines).groupBy("doc").agg(runs),
        build_columns,
    )
