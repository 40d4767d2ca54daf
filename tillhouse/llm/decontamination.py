"""Detect benchmark passages in documents with a prefix-filtered set join built from DataFrame functions.

Each benchmark item is split into windows, and each window into word shingles. A document can contain a window
only if it contains all of its shingles, so with shingles ordered by corpus frequency, the prefix is just the
rarest one. That shingle is the only join key. Its offset in the window gives the candidate start position,
length and position filters drop out-of-bounds spans, and the remaining spans are verified word for word.
Frequent phrases therefore generate no candidates, and documents are never cross-joined with benchmark items.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    Workspace,
    broadcast_if_small,
    join_wide_rows,
    coalesce_empty,
    repartition_if_needed,
    stored,
    prepare_texts,
)
from tillhouse.operators.joins import lookup_join

# Words consist of ASCII letters, digits and any non-ASCII characters. Separators are listed individually because
# Java's regex engine uses a lookup table for those, but tests ranges sequentially on every character of the corpus.
WORD_SEPARATOR_PATTERN = (
    "["
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shingle_words: int = 4,
) -> DataFrame:
    """Return doc_id, n_words, n_hit, item_ids and contaminated for every document (see `find_benchmark_hits`).

    A null or empty text has no words and is not contaminated. Rows with a null doc_id are dropped, and the rest
    are deduplicated by doc_id.
    """
    texts = prepare_texts(docs)
    hits = find_benchmark_hits(
        texts, benchmark, window_words, min_hit_percent, shingle_words, with_misses=True
    )
    empty_item_ids = F.array().cast(hits.schema["item_ids"].dataType)
    return hits.fillna({"n_hit": 0, "contaminated": False}).withColumn(
        "item_ids", F.coalesce("item_ids", empty_item_ids)
    )


def find_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shingle_words: int = 4,
    with_misses: bool = False,
) -> DataFrame:
    """Return the documents that contain a window of a `benchmark` item (item_id, text), ignoring ASCII case.

    A window is `window_words` consecutive words of an item, or the whole item if it is shorter. The output has
    doc_id, n_words, n_hit (words covered by any match), item_ids (sorted and distinct) and contaminated (at
    least `min_hit_percent` percent of the words are covered). Items without words have no windows. Items with a
    null id count towards n_hit but are omitted from item_ids. `shingle_words` affects only performance.
    `with_misses` also returns unmatched documents, with n_words set and the other metrics null.
    """
    texts = prepare_texts(docs)
    with Workspace(docs.sparkSession) as workspace:
        windows = workspace.store(_build_windows(benchmark, window_words))
        shingles = workspace.store(
            _build_shingles(windows.select("window").distinct(), shingle_words)
        )
        scanned = workspace.store(
            _find_shingle_occurrences(repartition_if_needed(texts), shingles)
        )
        occurrences = scanned.filter("in_benchmark")
        spans = workspace.store(
            _find_candidate_spans(
                occurrences, _select_rarest_shingles(shingles, occurrences)
            )
        )
        matches = workspace.store(
            lookup_join(
                _extract_candidate_windows(join_wide_rows(texts, spans, "doc_id")),
                windows,
                "window",
                "left_semi",
            )
        )
        items = lookup_join(
            matches.select("doc_id", "window").distinct(), windows, "window"
        )
        items = items.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids")
        )
        is_contaminated = 100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")
        hits = stored(
            _count_covered_words(matches)
            .join(items, "doc_id")
            .withColumn("contaminated", is_contaminated)
        )
        if not with_misses:
            return hits
        word_counts = stored(scanned.filter("is_first").select("doc_id", "n_words"))
        return word_counts.join(hits.drop("n_words"), "doc_id", "left")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _fold_case(text: Column) -> Column:
    """Apply Unicode upper-casing, which is much cheaper than `_ascii_lower` and sufficient for finding candidates.

    Word boundaries are preserved, and words that are equal under `_ascii_lower` are also equal here. To ensure
    this, invalid UTF-8 is repaired with `_ascii_lower`, and an explicit collation bypasses the JVM locale.
    """
    valid_text = F.when(F.is_valid_utf8(text), text).otherwise(_ascii_lower(text))
    return F.collate(F.upper(F.collate(valid_text, "UNICODE")), "UTF8_BINARY")


def _split_words(
    text: Column | str, case_fold: Callable[[Column], Column] = _ascii_lower
) -> Column:
    return F.array_remove(
        F.split(case_fold(coalesce_empty(text)), WORD_SEPARATOR_PATTERN), ""
    ).alias("words")


def _window_starts(words_col: str, length: int) -> Column:
    """Explode the zero-based start of each window of `length` words, or just 0 if there are fewer words."""
    return F.explode(
        F.sequence(F.lit(0), F.greatest(F.size(words_col) - length, F.lit(0)))
    )


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    items = benchmark.select("item_id", _split_words("text")).filter(
        F.size("words") > 0
    )
    starts = items.select(
        "item_id", "words", _window_starts("words", window_words).alias("start")
    )
    return starts.select(
        "item_id", F.slice("words", F.col("start") + 1, window_words).alias("window")
    ).distinct()


def _build_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per shingle of each window, with its offset, hash and size in words."""
    words = F.slice("words", F.col("offset") + 1, shingle_words)
    case_folded = windows.select(
        "window", _split_words(F.array_join("window", " "), _fold_case)
    )
    offsets = case_folded.select(
        "*", _window_starts("words", shingle_words).alias("offset")
    )
    return offsets.select(
        "window",
        "offset",
        F.xxhash64(words).alias("shingle"),
        F.size(words).alias("size"),
    )


def _find_shingle_occurrences(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """Return (doc_id, n_words, position, shingle) for each benchmark shingle occurrence, flagged `in_benchmark`.

    Each document's first row, flagged `is_first`, is always retained to avoid counting its words again.
    """
    sizes = [size for (size,) in shingles.select("size").distinct().collect()] or [1]
    # Hashing the words as separate arguments gives the same result as hashing them as an array.
    hashes = [
        F.xxhash64(
            *[F.get("words", F.col("position") + offset) for offset in range(size)]
        )
        for size in sizes
    ]
    words = texts.select("doc_id", _split_words("text", _fold_case))
    positions = words.select("*", _window_starts("words", min(sizes)).alias("position"))
    n_words = F.size("words").cast("bigint").alias("n_words")
    doc_shingles = positions.select(
        "doc_id",
        n_words,
        "position",
        F.posexplode(F.array(*hashes)).alias("nth", "shingle"),
    )
    benchmark_shingles = broadcast_if_small(
        shingles.select("shingle").distinct().withColumn("in_benchmark", F.lit(True))
    )
    flagged = lookup_join(
        doc_shingles, benchmark_shingles, "shingle", "left"
    ).withColumn("is_first", F.expr("position = 0 AND nth = 0"))
    return flagged.filter("in_benchmark OR is_first").drop("nth")


def _select_rarest_shingles(shingles: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Return each window's rarest shingle with its offset and the window length, deduplicated across windows."""
    frequencies = lookup_join(
        shingles, occurrences.groupBy("shingle").count(), "shingle", "left"
    ).fillna({"count": 0})
    rarest = frequencies.groupBy("window").agg(
        F.min(F.struct("count", "shingle", "offset")).alias("rarest")
    )
    return rarest.select(
        "rarest.shingle", "rarest.offset", F.size("window").alias("length")
    ).distinct()


def _find_candidate_spans(occurrences: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Collect, per document, the in-bounds (start, length) spans implied by prefix matches."""
    start = F.col("position") - F.col("offset")
    in_bounds = lookup_join(occurrences, prefixes, "shingle").filter(
        start.between(0, F.col("n_words") - F.col("length"))
    )
    spans = F.collect_set(F.struct(start.alias("start"), "length")).alias("places")
    return in_bounds.groupBy("doc_id", "n_words").agg(spans)


def _extract_candidate_windows(candidates: DataFrame) -> DataFrame:
    spans = candidates.select(
        "doc_id", "n_words", "places", _split_words("text")
    ).select("*", F.inline("places"))
    window = F.slice("words", F.col("start") + 1, F.col("length")).alias("window")
    return spans.select("doc_id", "n_words", "start", window)


def _count_covered_words(matches: DataFrame) -> DataFrame:
    """Return (doc_id, n_words, n_hit), counting words covered by overlapping matches only once."""
    end = F.col("start") + F.size("window")
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    newly_covered = F.greatest(
        end - F.greatest("start", F.max(end).over(preceding_rows)), F.lit(0)
    )
    return (
        matches.withColumn("added", newly_covered)
        .groupBy("doc_id", "n_words")
        .agg(F.sum("added").alias("n_hit"))
    )
