"""Allow or block URLs by rule, falling back to a tree of path templates. Uses only DataFrame functions.

Each host's paths form a prefix tree of segments, which is generalized in three steps:

1. Replace variable segments with wildcards: numbers and hexadecimal IDs by pattern, others by low frequency.
2. Merge sibling branches, and their subtrees, whose block rates are indistinguishable from their parent's.
3. Smooth block rates from the root down, and reject templates that reach the purity threshold.

Pages are pre-aggregated by path shape, so even a very large host does not cause data skew in the tree.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import Workspace, deduplicate_by_key, coalesce_empty, stored
from tillhouse.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"
RARE_SEGMENT, MERGED_BRANCHES = "*", "{any}"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)"
_HEX_ID_PATTERN = (
    r"(?<=/)(?=[a-fA-F-]*[0-9])(?=[0-9-]*[a-fA-F])[0-9a-fA-F-]{16,}+(?![^/.])"
)
_COUNT_COLUMNS = ("pages", "labelled", "blocked")


class Rule(NamedTuple):
    """A rule matching URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TreeSettings:
    """Thresholds for generalizing paths and rejecting templates.

    A segment is rare if fewer than `least_pages` of its host's pages have it at that depth. A branch is merged
    if its blocked count is within `merge_deviations` standard deviations of the count expected from its parent's
    block rate. Each node's block rate is smoothed towards its parent's (or `prior`, for the root) with a
    pseudocount of `prior_weight`. A template is rejected if it has labelled pages of its own and its smoothed
    block rate is at least `purity`.
    """

    least_pages: int = 3
    merge_deviations: float = 1.0
    prior: float = 0.1
    prior_weight: float = 2.0
    purity: float = 0.8


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    labels: DataFrame | None = None,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return one row per page: page_id, host, path, rule (null if none matches), verdict, template and purity.

    The longest matching rule applies, with ties going to the first listed. Unmatched pages are classified by the
    tree, which is trained on `labels` (page_id, blocked) and on the rule verdicts of unlabelled pages. A null
    URL, or one without "://", has an empty host and path. Rows with a null page_id are dropped and the rest are
    deduplicated by page_id. A page with conflicting labels is treated as blocked.
    """
    evaluated_urls = apply_rules(parse_urls(pages), rules).withColumn(
        "shape", _path_shape(F.col("path"))
    )
    label = F.col("verdict") == BLOCK
    examples = evaluated_urls
    if labels is not None:
        explicit_labels = labels.select(
            F.col("page_id").cast("bigint"), F.col("blocked").cast("boolean")
        )
        examples = evaluated_urls.join(
            deduplicate_by_key(explicit_labels, "page_id"), "page_id", "left"
        )
        label = F.coalesce("blocked", label)
    templates = learn_path_templates(
        examples.select("host", "shape", label.alias("blocked")), settings
    )
    verdict = F.coalesce(
        "verdict", F.when(F.col("rejected"), BLOCK).otherwise(ALLOW)
    ).alias("verdict")
    urls_with_templates = lookup_join(
        evaluated_urls, templates, ["host", "shape"], "left"
    )
    return urls_with_templates.select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )


def parse_urls(pages: DataFrame) -> DataFrame:
    """Parse URLs into (page_id, host, path).

    The host follows the first "://", with only A-Z lowercased. The path ends at "?" or "#".
    """
    urls = deduplicate_by_key(
        pages.select(
            F.col("page_id").cast("bigint"), coalesce_empty("url").alias("url")
        ),
        "page_id",
    )
    host = F.translate(
        F.regexp_extract("url", _URL_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return urls.select(
        "page_id",
        host.alias("host"),
        F.regexp_extract("url", _URL_PATTERN, 2).alias("path"),
    )


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add `rule` and `verdict` from the longest matching rule, or nulls if none matches."""
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"A rule's verdict is {ALLOW} or {BLOCK}.")
    dot_prefixed_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dot_prefixed_host.endswith(f".{rule.host}")
            & F.col("path").startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    return urls.withColumns({"rule": longest_match[0], "verdict": longest_match[1]})


def learn_path_templates(
    examples: DataFrame, settings: TreeSettings = TreeSettings()
) -> DataFrame:
    """Return (host, shape, template, purity, rejected) for each host and path shape in `examples`.

    `examples` has one (host, shape, blocked) row per page, where `blocked` is null for unlabelled pages.
    """
    count_exprs = (
        F.count("*").alias("pages"),
        F.count("blocked").alias("labelled"),
        F.count_if("blocked").alias("blocked"),
    )
    with Workspace(examples.sparkSession) as workspace:
        shapes = examples.groupBy("host", "shape").agg(*count_exprs)
        # A path starts with "/", so its first segment is empty and represents the host's root.
        paths = workspace.store(shapes.withColumn("segments", F.split("shape", "/")))
        paths = workspace.store(_generalize_rare_segments(paths, settings))
        paths = workspace.store(_merge_similar_branches(paths, settings))
        return stored(_classify_templates(paths, settings))


def _path_shape(path: Column) -> Column:
    return F.regexp_replace(
        F.regexp_replace(path, _HEX_ID_PATTERN, "{id}"), "[0-9]+", "{n}"
    )


def _explode_segments(paths: DataFrame) -> DataFrame:
    """Return one row per path segment, with the IDs of its tree node and that node's parent."""

    def hash_prefix(depth: Column) -> Column:
        return F.xxhash64("host", depth, F.slice("segments", 1, depth))

    segments = paths.select("*", F.posexplode("segments").alias("depth", "segment"))
    node_columns = hash_prefix(F.col("depth") + 1).alias("node"), hash_prefix(
        F.col("depth")
    ).alias("parent")
    return segments.select(
        _path_id(), "host", "depth", "segment", *node_columns, *_COUNT_COLUMNS
    )


def _path_id() -> Column:
    return F.struct(F.xxhash64("host", "shape"), F.hash("host", "shape")).alias(
        "path_id"
    )


def _collect_along_paths(
    paths: DataFrame, segments: DataFrame, value: Column, output_column: str
) -> DataFrame:
    """Collect `value` over each path's segments into the array `output_column`, ordered from the root down."""
    ordered_values = F.sort_array(
        F.collect_list(F.struct("depth", value.alias("value")))
    )["value"]
    values_by_path = segments.groupBy("path_id").agg(
        ordered_values.alias(output_column)
    )
    return (
        paths.drop(output_column)
        .select("*", _path_id())
        .join(values_by_path, "path_id")
        .drop("path_id")
    )


def _count_labels_by(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(
        *[F.sum(name).alias(f"{key}_{name}") for name in ("labelled", "blocked")]
    )


def _generalize_rare_segments(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    segments = _explode_segments(paths)
    join_keys = ["host", "depth", "segment"]
    support = segments.groupBy(join_keys).agg(F.sum("pages").alias("support"))
    is_rare = (F.col("support") < settings.least_pages) & (F.col("segment") != "")
    generalized_segment = F.when(is_rare, RARE_SEGMENT).otherwise(F.col("segment"))
    return _collect_along_paths(
        paths,
        lookup_join(segments, support, join_keys),
        generalized_segment,
        "segments",
    )


def _merge_similar_branches(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    """Merge sibling branches whose block rates are close to their parent's.

    Unlabelled branches are skipped because their similarity is unknown. A merge requires at least two siblings.
    """
    segments = _explode_segments(paths)
    branches = (
        segments.groupBy("parent", "node")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
        .filter("labelled > 0")
    )
    parent_rate = F.col("parent_blocked") / F.col("parent_labelled")
    # Apply a finite population correction: the branch's pages are drawn from the parent's without replacement.
    variance = (
        F.col("labelled")
        * parent_rate
        * (1 - parent_rate)
        * (1 - F.col("labelled") / F.col("parent_labelled"))
    )
    is_similar = (
        F.pow(F.col("blocked") - F.col("labelled") * parent_rate, 2)
        <= settings.merge_deviations**2 * variance
    )
    similar_branches = lookup_join(
        branches, _count_labels_by(branches, "parent"), "parent"
    ).filter(is_similar)
    branches_to_merge = lookup_join(
        similar_branches,
        similar_branches.groupBy("parent").count().filter("count > 1"),
        "parent",
    )
    merged_segments = lookup_join(
        segments,
        branches_to_merge.select("node", F.lit(MERGED_BRANCHES).alias("merged")),
        "node",
        "left",
    )
    return _collect_along_paths(
        paths, merged_segments, F.coalesce("merged", "segment"), "segments"
    )


def _classify_templates(paths: DataFrame, settings: TreeSettings) -> DataFrame:
    def smooth_block_rate(parent_rate: Column, node: Column) -> Column:
        return (node["node_blocked"] + settings.prior_weight * parent_rate) / (
            node["node_labelled"] + settings.prior_weight
        )

    # Segments never contain "/", so this sentinel leaf separates a template's own pages from its descendants'.
    segments = _explode_segments(
        paths.withColumn("segments", F.array_append("segments", "/"))
    )
    segments = lookup_join(segments, _count_labels_by(segments, "node"), "node")
    paths = _collect_along_paths(
        paths, segments, F.struct("node_labelled", "node_blocked"), "lineage"
    )
    # Nodes on a path with equal counts cover the same labels, so deduplicate them to avoid double counting.
    purity = F.aggregate(
        F.array_distinct("lineage"), F.lit(float(settings.prior)), smooth_block_rate
    )
    is_rejected = (F.element_at("lineage", -1)["node_labelled"] > 0) & (
        purity >= settings.purity
    )
    template = F.array_join("segments", "/").alias("template")
    return paths.select(
        "host", "shape", template, purity.alias("purity"), is_rejected.alias("rejected")
    )
