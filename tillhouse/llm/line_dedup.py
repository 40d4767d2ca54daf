"""Remove near-duplicate lines with an exact set-similarity join built from DataFrame functions.

Each line is treated as a set of tokens. With tokens in a global order, rarest first, two similar lines must
share one of their first few tokens (Xiao et al., 2008), so only these *prefixes* are joined. Length,
positional and bitmap filters (Sandes et al., 2020) then bound the number of tokens in which a pair differs,
and the remaining pairs are verified on the full sets. The filters use 32-bit hashes of each line's distinct
tokens. Hash collisions only make lines look more similar, so they cause no false negatives.

One earlier match is enough to remove a line, so the pairs within a duplicate cluster are never enumerated.
Exact duplicates are removed first, then semi joins select the lines that have any candidate. These are compared
with a few of the earliest lines per token, and only those still unmatched are compared with all their candidates.
"""

from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    Workspace,
    broadcast_if_small,
    join_wide_rows,
    deduplicate_by_key,
    coalesce_empty,
    repartition_if_needed,
    stored,
    prepare_texts,
)
from tillhouse.operators.joins import lookup_join

# Tokens are counted in at most 2 ** RARITY_BITS hash slots, which bounds the size of the frequency table.
RARITY_BITS = 22

# Maximum number of lines per token that a task holds at once.
LINES_PER_BUCKET = 4096

_NON_SPACE_WHITESPACE = "\t\x0b\x0c\r"
_DIGEST_COLUMNS = ["digest", "second_digest"]
_EARLY_CANDIDATES_PER_TOKEN = 4
_LEVELS_PER_DOUBLING = 3
_ROWS_PER_PAGE = 4096
_SHORT_LINE_TOKENS = 64
_SKETCH_COLUMNS = ["size", "parity", "half_parity"]
_SLOTS_PER_ROW = 8


def dedup_lines(
    docs: DataFrame, threshold: float = 0.8, lines_per_bucket: int = LINES_PER_BUCKET
) -> DataFrame:
    """Remove near-duplicate lines and return doc_id, text, n_lines (before removal) and n_removed per document.

    See `find_repeated_lines` for the matching rules. A null text stays null and has no lines. Rows with a null
    doc_id are dropped, and the rest are deduplicated by doc_id.
    """
    texts = deduplicate_by_key(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")),
        "doc_id",
    )
    cleaned = remove_lines(
        texts, _find_repeated_lines(texts, threshold, lines_per_bucket)
    )
    return cleaned.select("doc_id", "text", "n_lines", "n_removed")


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Remove `lines`, given as distinct (doc_id, line_no) rows, from the texts and set n_lines and n_removed."""
    removed_line_nos = F.col("_gone")
    text_lines = F.col("_parts")
    retained_line_nos = F.array_except(
        F.sequence(F.lit(0), F.size(text_lines) - 1), removed_line_nos
    )
    # A downstream filter on text inlines the split. Binding it to `line_array` avoids re-evaluating it for every line.
    retained_lines = F.transform(
        F.array(text_lines),
        lambda line_array: F.transform(
            retained_line_nos, lambda line_no: line_array[line_no]
        ),
    )[0]
    removals_by_doc = lines.groupBy("doc_id").agg(
        F.collect_list("line_no").alias("_gone")
    )
    updated_columns = {
        "text": F.when(removed_line_nos.isNull(), F.col("text")).otherwise(
            F.array_join(retained_lines, "\n")
        ),
        "n_lines": F.coalesce(F.array_size(text_lines), F.lit(0)).cast("bigint"),
        "n_removed": F.coalesce(F.array_size(removed_line_nos), F.lit(0)).cast(
            "bigint"
        ),
    }
    joined = (
        docs.drop("_gone")
        .join(removals_by_doc, "doc_id", "left")
        .withColumn("_parts", F.split("text", "\n"))
    )
    return joined.withColumns(updated_columns).drop("_gone", "_parts")


def find_repeated_lines(
    docs: DataFrame, threshold: float = 0.8, lines_per_bucket: int = LINES_PER_BUCKET
) -> DataFrame:
    """Return (doc_id, line_no) for lines whose token Jaccard similarity to an earlier line is at least `threshold`.

    Lines are ordered by doc_id, then by zero-based line_no, so the first occurrence is kept. An earlier line
    counts as a match even if it is itself a duplicate. Lines are split on line feeds and tokens on other ASCII
    whitespace. Matching is case-sensitive, and lines without tokens never match.
    """
    return _find_repeated_lines(prepare_texts(docs), threshold, lines_per_bucket)


def _find_repeated_lines(
    texts: DataFrame, threshold: float, lines_per_bucket: int
) -> DataFrame:
    min_similarity = Fraction(str(threshold))
    if not 0 < min_similarity <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    with Workspace(texts.sparkSession) as workspace:
        with Workspace(texts.sparkSession) as ranking_workspace:
            lines = ranking_workspace.store_hashes(
                _hash_lines(repartition_if_needed(texts))
            )
            exact_duplicates = workspace.store(_find_exact_duplicates(lines))
            unique_lines = _exclude_lines(lines, exact_duplicates)
            levels, mask = _compute_rarity_levels(unique_lines, ranking_workspace)
            prefixes = workspace.store_hashes(
                _build_prefixes(unique_lines, levels, mask, min_similarity)
            )
        candidates = workspace.store(
            _find_candidate_lines(prefixes, min_similarity, lines_per_bucket, workspace)
        )
        line_texts = workspace.store(_fetch_line_text(texts, candidates, workspace))
        first_pass_matches = workspace.store(
            _verify_pairs(
                _find_earliest_pairs(candidates, min_similarity),
                line_texts,
                min_similarity,
            )
        )
        unmatched = _exclude_lines(candidates, first_pass_matches)
        second_pass_matches = _verify_pairs(
            _find_all_pairs(unmatched, candidates, min_similarity, lines_per_bucket),
            line_texts,
            min_similarity,
        )
        return stored(
            exact_duplicates.unionByName(first_pass_matches)
            .unionByName(second_pass_matches)
            .select("place.*")
        )


def _exclude_lines(lines: DataFrame, excluded: DataFrame) -> DataFrame:
    return lines.join(
        broadcast_if_small(excluded.select("line_id")), "line_id", "left_anti"
    )


def _split_lines(text: Column) -> Column:
    """Split text into lines, replacing other ASCII whitespace with spaces so that tokenizing needs no slow regex."""
    has_other_whitespace = reduce(or_, map(text.contains, _NON_SPACE_WHITESPACE))
    normalized = F.translate(
        text, _NON_SPACE_WHITESPACE, " " * len(_NON_SPACE_WHITESPACE)
    )
    return F.split(F.when(has_other_whitespace, normalized).otherwise(text), "\n")


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return line_id (stable once materialized), place, digests and distinct token hashes for each non-blank line."""
    lines = texts.select(
        "doc_id",
        F.posexplode(_split_lines(coalesce_empty("text"))).alias("line_no", "line"),
    )
    tokens = F.array_except(F.split("line", " "), F.array(F.lit("")))
    return lines.filter(F.ltrim("line") != "").select(
        F.monotonically_increasing_id().alias("line_id"),
        F.struct("doc_id", "line_no").alias("place"),
        F.xxhash64("line").alias("digest"),
        F.hash("line").alias("second_digest"),
        F.transform(tokens, lambda token: F.hash(token)).alias("tokens"),
    )


def _build_sketch(tokens: Column) -> list[Column]:
    """Build a line's token count and bitmap columns.

    Each token flips one bit of `parity`. For long lines, about half of the tokens also flip that bit of
    `half_parity`, so the two columns together form a 128-bit bitmap.
    """

    def flip_bit(bits: Column, token: Column) -> Column:
        return bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), token)
        )

    size = F.size(tokens)
    empty_bitmap = F.lit(0).cast("bigint")
    half_parity = F.aggregate(
        tokens,
        empty_bitmap,
        lambda bits, token: F.call_function(
            "if", token < 0, flip_bit(bits, token), bits
        ),
    )
    values = (
        size,
        F.aggregate(tokens, empty_bitmap, flip_bit),
        F.when(size > _SHORT_LINE_TOKENS, half_parity),
    )
    return [value.alias(name) for name, value in zip(_SKETCH_COLUMNS, values)]


def _fetch_line_text(
    texts: DataFrame, lines: DataFrame, workspace: Workspace
) -> DataFrame:
    """Look up the text of the given lines and return (line_id, place, size, line)."""
    lines_by_doc = lines.groupBy("place.doc_id").agg(
        F.collect_list(F.struct("line_id", "place", "size")).alias("wanted")
    )
    joined = join_wide_rows(texts, workspace.store(lines_by_doc), "doc_id")
    joined = joined.select("wanted", _split_lines(F.col("text")).alias("lines")).select(
        "lines", F.inline("wanted")
    )
    return joined.withColumn("line", F.col("lines")[F.col("place.line_no")]).drop(
        "lines"
    )


def _find_exact_duplicates(lines: DataFrame) -> DataFrame:
    """Find exact duplicates of earlier lines. `place` is encoded as a number because a struct `min` forces a sort."""
    order_key = F.col("place.doc_id").cast("decimal(20,0)") * 2**31 + F.col(
        "place.line_no"
    )
    first_occurrences = lines.groupBy(*_DIGEST_COLUMNS).agg(
        F.min(order_key).alias("first"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        lines, first_occurrences.filter("copies > 1"), _DIGEST_COLUMNS
    ).filter(order_key > F.col("first"))
    return duplicates.select("line_id", "place")


def _log_scale_count(count: Column) -> Column:
    """Quantize a count to a log-scale level that fits in a byte. Null, 0 and 1 map to level 0."""
    return F.least(
        F.ceil(F.log2(F.greatest(count, F.lit(1))) * _LEVELS_PER_DOUBLING), F.lit(127)
    )


def _compute_rarity_levels(
    lines: DataFrame, workspace: Workspace
) -> tuple[Column, int]:
    """Return an array of log-scaled token frequencies indexed by hash slot, and the slot mask.

    Any token order gives the same result, so slot collisions only make pruning less effective.
    """
    tokens = lines.select(F.explode("tokens").alias("token"))
    counts = workspace.store(
        tokens.groupBy(
            F.col("token").bitwiseAND(2**RARITY_BITS - 1).alias("slot")
        ).count()
    )
    mask = (
        2 ** min((_SLOTS_PER_ROW * (counts.count() + 1)).bit_length(), RARITY_BITS) - 1
    )
    slot = F.col("slot").bitwiseAND(mask)
    zero_padding = lines.sparkSession.range(0, mask + 1, _SLOTS_PER_ROW).withColumn(
        "count", F.lit(0)
    )
    totals = [
        F.sum(F.when(slot % _SLOTS_PER_ROW == offset, F.col("count")))
        for offset in range(_SLOTS_PER_ROW)
    ]
    rows = counts.union(zero_padding).groupBy(
        F.floor(slot / _SLOTS_PER_ROW).alias("number")
    )
    rows = rows.agg(
        F.array(*[_log_scale_count(total).cast("tinyint") for total in totals]).alias(
            "levels"
        )
    )
    concatenated_levels = F.flatten(
        F.sort_array(F.collect_list(F.struct("number", "levels")))["levels"]
    ).alias("levels")
    pages = rows.groupBy(F.floor(F.col("number") / _ROWS_PER_PAGE).alias("page")).agg(
        concatenated_levels
    )
    return (
        pages.withColumnRenamed("page", "number").agg(concatenated_levels).scalar(),
        mask,
    )


def _build_prefixes(
    lines: DataFrame, levels: Column, mask: int, min_similarity: Fraction
) -> DataFrame:
    """Return line_id, place, size, bitmap and prefix per line. Prefix tokens hold their level above the hash bits."""

    def to_sort_key(token: Column) -> Column:
        level = F.col("levels")[token.bitwiseAND(mask)].cast("bigint")
        # Spark sorts an array much faster if its element type is non-nullable.
        return F.coalesce(F.shiftleft(level, 32) + token, F.lit(0))

    tokens = F.col("tokens")
    prefix = F.slice(
        F.sort_array(F.transform(tokens, to_sort_key)),
        1,
        _floor_fraction(F.size(tokens), 1 - min_similarity) + 1,
    )
    # `levels` needs its own projection to be inlined. Alongside other computed columns, it is copied into every row.
    return lines.withColumn("levels", levels).select(
        "line_id", "place", *_build_sketch(tokens), prefix.alias("prefix")
    )


def _floor_fraction(size: Column, fraction: Fraction) -> Column:
    """Compute floor(size * fraction) using integer arithmetic."""
    scaled = size.cast("bigint") * fraction.numerator
    return F.call_function("div", scaled, F.lit(fraction.denominator)).cast("int")


def _may_match(min_similarity: Fraction) -> Column:
    """Build a predicate that rejects postings `own` and `other` only if their lines are dissimilar or share an earlier token.

    The length, bitmap and positional filters each give a lower bound on the size of the symmetric difference.
    """
    size, position, parity, half_parity = (
        F.col(f"own.{name}") for name in ("size", "position", "parity", "half_parity")
    )
    other_size = F.col("other.size")
    other_position = F.col("other.position")
    numerator = min_similarity.numerator
    denominator = min_similarity.denominator

    def is_within_threshold(distance: Column) -> Column:
        return distance.cast("bigint") * (denominator + numerator) <= (
            size + other_size
        ).cast("bigint") * (denominator - numerator)

    parity_diff = parity.bitwiseXOR(F.col("other.parity"))
    half_parity_diff = half_parity.bitwiseXOR(F.col("other.half_parity"))
    bitmap_bound = F.coalesce(
        F.bit_count(half_parity_diff)
        + F.bit_count(half_parity_diff.bitwiseXOR(parity_diff)),
        F.bit_count(parity_diff),
    )
    length_bound = F.abs(size - other_size)
    position_bound = (
        position
        + other_position
        + F.abs((size - position) - (other_size - other_position))
    )
    return (
        is_within_threshold(length_bound)
        & is_within_threshold(bitmap_bound)
        & is_within_threshold(position_bound)
    )


def _find_candidate_lines(
    prefixes: DataFrame,
    min_similarity: Fraction,
    lines_per_bucket: int,
    workspace: Workspace,
) -> DataFrame:
    """Return candidate lines, keeping the prefix tokens that have a possible match or are too frequent to join directly.

    The first token shared by two similar lines lies in roughly the first half of the shorter line's prefix. Full
    prefixes therefore probe only these leading tokens, and the few matching postings are joined back to find all
    their shorter counterparts.
    """

    def semi_join_postings(
        postings: DataFrame, other_postings: DataFrame, size_condition: str
    ) -> DataFrame:
        join_condition = F.expr(
            f"own.token = other.token AND {size_condition} AND own.line_id != other.line_id"
        ) & _may_match(min_similarity)
        return postings.alias("own").join(
            other_postings.alias("other").hint("merge"), join_condition, "left_semi"
        )

    postings = prefixes.select(
        "line_id", *_SKETCH_COLUMNS, F.posexplode("prefix").alias("position", "token")
    )
    level = F.shiftright(F.col("token") + 2**31, 32)
    max_level = _log_scale_count(F.lit(lines_per_bucket))
    shared_postings = postings.filter(level.between(1, max_level))
    leading_postings = shared_postings.filter(
        F.col("position")
        <= _floor_fraction(F.col("size"), (1 - min_similarity) / (1 + min_similarity))
    )
    longer_matches = workspace.store(
        semi_join_postings(shared_postings, leading_postings, "own.size >= other.size")
    )
    probed_postings = leading_postings.join(
        broadcast_if_small(longer_matches.select("token")), "token", "left_semi"
    )
    shorter_matches = semi_join_postings(
        probed_postings, longer_matches, "own.size < other.size"
    )
    candidate_postings = longer_matches.unionByName(shorter_matches).unionByName(
        postings.filter(level > max_level)
    )
    postings_by_line = candidate_postings.groupBy("line_id").agg(
        F.collect_set(F.struct("token", "position")).alias("prefix")
    )
    return join_wide_rows(
        prefixes.drop("prefix"), workspace.store(postings_by_line), "line_id"
    )


def _explode_postings(candidates: DataFrame) -> DataFrame:
    return candidates.select("line_id", "place", *_SKETCH_COLUMNS, F.inline("prefix"))


def _find_candidate_pairs(
    probes: DataFrame, index: DataFrame, join_keys: list[str], min_similarity: Fraction
) -> DataFrame:
    pairs = probes.alias("own").join(index.hint("merge").alias("other"), join_keys)
    pairs = pairs.filter(
        (F.col("other.place") < F.col("own.place")) & _may_match(min_similarity)
    )
    return pairs.select(
        "own.line_id", F.col("other.line_id").alias("other_line_id")
    ).distinct()


def _find_earliest_pairs(candidates: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Hash each token's lines into a few buckets and find candidate pairs against the earliest line of each bucket."""
    postings = _explode_postings(candidates)
    bucket = F.pmod(F.xxhash64("token", "place"), F.lit(_EARLY_CANDIDATES_PER_TOKEN))
    line = F.struct("place", "line_id", "position", *_SKETCH_COLUMNS)
    earliest = postings.groupBy("token", bucket).agg(F.min(line).alias("line"))
    return _find_candidate_pairs(
        postings, earliest.select("token", "line.*"), ["token"], min_similarity
    )


def _find_all_pairs(
    unmatched: DataFrame,
    candidates: DataFrame,
    min_similarity: Fraction,
    lines_per_bucket: int,
) -> DataFrame:
    """Find all candidate pairs for the `unmatched` lines, salting skewed tokens and probing every salt bucket."""
    index = _explode_postings(candidates)
    skewed_tokens = (
        index.groupBy("token")
        .agg(F.ceil(F.count("*") / lines_per_bucket).alias("parts"))
        .filter("parts > 1")
    )
    bucket_count = F.coalesce("parts", F.lit(1))
    index = lookup_join(index, skewed_tokens, "token", "left").withColumn(
        "part", F.pmod(F.xxhash64("place"), bucket_count)
    )
    probes = lookup_join(_explode_postings(unmatched), skewed_tokens, "token", "left")
    probes = probes.withColumn(
        "part", F.explode(F.sequence(F.lit(0), bucket_count - 1))
    )
    return _find_candidate_pairs(
        probes.drop("parts"), index.drop("parts"), ["token", "part"], min_similarity
    )


def _verify_pairs(
    pairs: DataFrame, line_texts: DataFrame, min_similarity: Fraction
) -> DataFrame:
    """Return (line_id, place) for lines whose exact Jaccard similarity to any candidate is at least `min_similarity`."""
    other_texts = line_texts.select(
        *[F.col(name).alias(f"other_{name}") for name in ("line_id", "size", "line")]
    )
    joined = lookup_join(
        lookup_join(pairs, line_texts.hint("merge"), "line_id"),
        other_texts.hint("merge"),
        "other_line_id",
    )
    shared_tokens = F.array_remove(
        F.array_intersect(F.split("line", " "), F.split("other_line", " ")), ""
    )
    overlap = F.size(shared_tokens).cast("bigint")
    total_size = F.col("size").cast("bigint") + F.col("other_size")
    is_similar = (
        overlap * (min_similarity.denominator + min_similarity.numerator)
        >= total_size * min_similarity.numerator
    )
    return joined.filter(is_similar).select("line_id", "place").distinct()
