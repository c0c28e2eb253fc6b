"""Removal of repeated runs of lines, cut where their content says. Only built-in functions are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hearthstat.llm.frames import AliasedInput, id_sort_key, null_to_empty
from hearthstat.llm.joins import ROWS_PER_SALT, attach
from hearthstat.llm.staging import StagingArea, store
from hearthstat.operators.columns import derive_columns

# The prime modulus and the base of the polynomial rolling hash; their product fits a bigint.
MODULUS = 2**31 - 1
BASE = 48_271
# Where the content gives no cut, one is forced after this many lines times the divisor.
FORCED_CUT_FACTOR = 8
# One line among blank ones, such as a heading or a closing brace, is not a block.
HAS_TWO_LINES = r"chunk RLIKE '^\\s*+[^\\n]++\\s*+\\S'"


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, divisor: int = 2, fingerprint_bits: int = 64
) -> DataFrame:
    """Remove from ``text`` every block of two or more lines with words that also occurs earlier in the corpus.

    Repeated chunks of ``line_chunks`` go first, with any blank lines in them. A block need not fill its chunks, so what
    they leave is searched for repeated ``line_pairs``. Only fingerprints are counted over the corpus; if one repeats,
    the lines are compared byte for byte, so fewer ``fingerprint_bits`` cost time and never text. The occurrence with
    the smallest doc_id and line is the original, and one that overlaps it is no repeat.

    Adds ``n_lines``, ``n_removed_lines`` and ``n_removed_chunks``, in which each stretch of lines that goes outside
    the repeated chunks counts as one more chunk.

    A null text stays null and, like an empty one, has no lines. Null ids come last. Rows with the same doc_id and
    text are one document and get the same result; different texts under one doc_id are ordered by their hash. An empty
    table gives an empty one, and input columns named like a result are replaced. A text is held whole, with its lines.
    """
    inputs = AliasedInput(docs)
    text = null_to_empty(inputs["text"])
    rows = inputs.rows.withColumns(
        {
            "doc": id_sort_key(inputs["doc_id"]),
            "version": F.xxhash64(text),
            "lines": F.split(text, "\n"),
        }
    )
    texts = rows.select("doc", "version", "lines")
    chunks = split_line_chunks(texts, window, divisor).withColumn(
        "is_pair", F.lit(False)
    )
    spans = chunks.unionByName(
        split_line_pairs(texts).withColumn("is_pair", F.lit(True))
    ).withColumn(
        "fingerprint",
        F.shiftright(F.xxhash64("chunk", "is_pair"), 64 - fingerprint_bits),
    )
    with StagingArea(docs.sparkSession) as staging:
        repeated = staging.store(
            spans.groupBy("fingerprint").count().filter("count > 1")
        )
        suspects = staging.store(
            attach(spans, repeated, ["fingerprint"], "inner", sizes=repeated)
        )
        whole = staging.store(
            _find_later_occurrences(
                suspects.filter("NOT is_pair"), repeated, staging
            ).distinct()
        )
        covered = whole.selectExpr(
            "doc",
            "version",
            "explode(sequence(first_line, end_line - 2)) AS first_line",
        )
        left_over = attach(
            suspects.filter("is_pair"), covered, covered.columns, "left_anti"
        )
        removals = store(
            _aggregate_removed_lines(
                whole.union(_find_later_occurrences(left_over, repeated, staging))
            )
        )

    # What stays lies between one removed line and the next.
    kept_lines = F.expr("""flatten(zip_with(
        array_prepend(removed, -1), array_append(removed, size(lines)),
        (gone, stop) -> slice(lines, gone + 2, stop - gone - 1)))""")
    return inputs.restore(
        attach(rows.drop("lines"), removals, ["doc", "version"]).withColumn(
            "lines", F.split(text, "\n")
        ),
        text=F.when(F.isnull("removed"), inputs["text"]).otherwise(
            F.array_join(kept_lines, "\n")
        ),
        n_lines=F.when(text == "", 0).otherwise(F.size("lines")).cast("bigint"),
        n_removed_lines=F.coalesce(F.array_size("removed"), F.lit(0)).cast("bigint"),
        n_removed_chunks=F.coalesce("removed_chunks", F.lit(0)).cast("bigint"),
    )


def split_line_chunks(rows: DataFrame, window: int, divisor: int) -> DataFrame:
    """Replace ``lines`` by one row per ``chunk`` of several lines, from ``first_line`` up to ``end_line``.

    A line is a hit if ``divisor`` divides the rolling hash over its own hash and those of the ``window - 1`` lines
    before. A chunk ends after a hit that follows a miss, unless one last line would be left over. So inserting or
    deleting lines moves only the cuts nearby.

    The rolling hash is constant in a run of equal lines, so a run is cut off at both ends and after every second
    line. Any other stretch is cut every ``FORCED_CUT_FACTOR * divisor`` lines. A last line joins the chunk before it
    in its stretch, and a line that stands alone beside a run is in no chunk.
    """
    others = [name for name in rows.columns if name != "lines"]
    # Arrays are combined by zip_with: one that is named inside a lambda might be computed anew for each element.
    rolling = "hashes"
    for lag in range(1, window):
        earlier = f"slice(array_repeat(0L, {lag}) || hashes, 1, size(hashes))"
        rolling = f"zip_with({rolling}, {earlier}, (total, line) -> (total * {BASE} + line) % {MODULUS})"
    hashed = derive_columns(
        rows, hashes=f"transform(lines, line -> pmod(xxhash64(line), {MODULUS}))"
    )
    hits = f"transform({rolling}, h -> h % {divisor} = 0)"
    marked = derive_columns(
        hashed,
        hits=f"slice({hits}, 1, greatest(size(lines) - 2, 0))",
        as_next="zip_with(lines, slice(lines, 2, size(lines)), (line, following) -> line = following)",
    )
    first_hits = "zip_with(hits, array_prepend(hits, true), (hit, previous) -> hit AND NOT previous)"
    by_run = "zip_with(array_prepend(as_next, false), slice(as_next, 2, size(lines)), (ends, starts) -> ends OR starts)"
    wanted = f"zip_with({first_hits}, {by_run}, (hit, edge) -> hit OR edge)"
    ends = f"zip_with({wanted}, as_next, (wanted, in_run) -> wanted AND NOT in_run)"
    bounded = derive_columns(
        marked,
        bounds=f"array_compact(transform({ends}, (ends, line) -> IF(ends, line + 1, NULL)))",
    )
    step = f"IF(get(lines, start) = get(lines, start + 1), 2, {FORCED_CUT_FACTOR * divisor})"
    starts = f"""flatten(zip_with(array_prepend(bounds, 0), array_append(bounds, size(lines)), (start, stop) ->
        sequence(start, greatest(stop - 2, start), {step})))"""
    cut = derive_columns(bounded, starts=starts)
    spans = """zip_with(starts, array_append(slice(starts, 2, size(starts)), size(lines)), (start, stop) ->
        struct(start, stop, array_join(slice(lines, start + 1, stop - start), '\\n')))"""
    return cut.selectExpr(
        *others, f"inline({spans}) AS (first_line, end_line, chunk)"
    ).filter(HAS_TWO_LINES)


def split_line_pairs(rows: DataFrame) -> DataFrame:
    """Replace ``lines`` by one row for every two adjacent lines with words, in the columns of ``line_chunks``."""
    others = [name for name in rows.columns if name != "lines"]
    pairs = """zip_with(slice(lines, 1, size(lines) - 1), slice(lines, 2, size(lines) - 1),
        (line, following) -> concat(line, '\\n', following))"""
    numbered = rows.selectExpr(*others, f"posexplode({pairs}) AS (first_line, chunk)")
    return derive_columns(numbered, end_line="first_line + 2").filter(HAS_TWO_LINES)


def _find_later_occurrences(
    suspects: DataFrame, repeated: DataFrame, staging: StagingArea
) -> DataFrame:
    """The chunks and pairs whose very bytes also stand at a place that ends before they start.

    The copies of a rare one meet in one task, so their text is shuffled once. Frequent ones would crowd that task,
    and are joined with their originals instead.
    """
    start, end = (
        F.struct("doc", "version", F.col(line).alias("line"))
        for line in ("first_line", "end_line")
    )
    alike = ["fingerprint", "is_pair", "chunk"]
    is_rare = F.col("count") <= ROWS_PER_SALT
    rare = suspects.filter(is_rare).withColumn(
        "first_end", F.min(end).over(Window.partitionBy(alike))
    )
    frequent = suspects.filter(~is_rare)
    firsts = (
        frequent.groupBy(alike)
        .agg(F.min(end))
        .toDF("fingerprint", "of_pair", "original", "first_end")
    )
    compared = attach(
        frequent, staging.store(firsts), ["fingerprint"], "inner", sizes=repeated
    )
    matched = compared.filter("is_pair = of_pair AND chunk = original").select(
        rare.columns
    )
    later = rare.union(matched).filter(start >= F.col("first_end"))
    return later.select("doc", "version", "first_line", "end_line", "is_pair")


def _aggregate_removed_lines(later: DataFrame) -> DataFrame:
    """Per document, the numbers of its ``removed`` lines in order, and how many ``removed_chunks`` they make."""
    numbers = "collect_set(sequence(first_line, end_line - 1))"
    spans = later.groupBy("doc", "version").agg(
        F.expr(f"{numbers} FILTER (WHERE NOT is_pair) AS chunks"),
        F.expr(f"{numbers} FILTER (WHERE is_pair) AS pairs"),
    )
    return derive_columns(
        spans, rest="array_except(flatten(pairs), flatten(chunks))"
    ).selectExpr(
        "doc",
        "version",
        "sort_array(flatten(chunks) || rest) AS removed",
        "size(chunks) + size(array_except(rest, transform(rest, line -> line + 1))) AS removed_chunks",
    )
