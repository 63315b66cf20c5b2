"""URL filtering using explicit rules, then a tree of path templates learned per host.

The tree is built level by level. Under each node, numbers and ids in a segment become placeholders.
Segments that are rare, or whose bad-page rate does not differ significantly from their siblings',
collapse to the wildcard `*`. Significant segments with similar rates are merged as
`first|…`, and their subtrees are combined. A template is blocked if its smoothed bad-page rate
is high. Only DataFrame functions are used, and no task has to hold an entire host or node.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    floor,
    get,
    isnotnull,
    lit,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    translate,
    try_divide,
    when,
)

from holdfast.errors import validate_choices
from holdfast.functions.numeric import ColumnOrName
from holdfast.llm.columns import flatten_struct
from holdfast.llm.words import word_count
from holdfast.operators.reshaping import get_unused_column_name
from holdfast.operators.skew import salt, salted_join, salt_bitmask, with_group_summary
from holdfast.sources.scratch import materialise

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Variable parts of a path segment: hashes and UUIDs are replaced first, then any other number.
_PLACEHOLDERS = {r"[0-9a-fA-F-]{24,}": "{id}", r"[0-9]+": "{n}"}
# Scripts, styles, comments, tags and character references. Unclosed markup matches to end of input.
_MARKUP = r"(?is)<(script|style)\b.*?(?:</\1|\z)[^>]*>?|<!--.*?(?:-->|\z)|<[^>]*>?|&#?\w{1,10};"
# Significant branches are merged if their bad-page rates fall in the same equal-width bin.
_SHARE_BANDS = 5


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to the prefix `path`."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class TemplateTree:
    """Parameters for learning and classifying path templates.

    A branch becomes a wildcard unless it has at least `min_pages` pages and its bad-page rate is at
    least `min_z` standard errors from its siblings'. Rates are smoothed with `prior_pages`
    pseudo-counts at rate `prior_share`. The last of the `levels` treats the remaining path as one
    segment.
    """

    reject_from: float = 0.8
    min_pages: int = 5
    min_z: float = 3.0
    prior_share: float = 0.2
    prior_pages: float = 4.0
    levels: int = 6

    def smoothed(self, n_bad: Column, n_labelled: Column) -> Column:
        return (n_bad + self.prior_share * self.prior_pages) / (
            n_labelled + self.prior_pages
        )


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host from the first `://` to `/`, `?` or `#`; empty if none."""
    host = coalesce(regexp_extract(url, _HOST_AND_PATH, 1), lit(""))
    return translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, excluding the query string and fragment; empty if none."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH, 2), lit(""))


def is_thin_page(html: ColumnOrName, min_words: int = 50) -> Column:
    """Flag pages with few visible words, as a weak label for `filter_urls`. Null for null HTML."""
    visible_text = regexp_replace(html, _MARKUP, " ")
    return when(isnotnull(html), word_count(visible_text) < min_words)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    is_bad: Column | None = None,
    tree: TemplateTree = TemplateTree(),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `template`, `bad_share` and `verdict` to every row.

    The longest matching rule applies, with block rules winning ties. Unmatched pages get their
    template's verdict. Templates are learned from all rows: those blocked by a rule count as bad,
    those allowed by a rule as good, and the rest are labelled by `is_bad` (null means unlabelled).

    A URL that is null or lacks `://` has an empty host and path. Duplicate rows count separately,
    identical URLs get the same verdict, and a template with no labels uses the prior rate. Empty
    input returns no rows, and output columns replace existing columns of the same name.
    """
    validate_choices("verdict", [rule.verdict for rule in rules], VERDICTS)
    host = url_host(url_column)
    path = url_path(url_column)
    page_salt = salt(id_column, url_column)
    label = lit(None).cast("boolean") if is_bad is None else is_bad
    parsed_urls = pages.select(
        host.alias("host"),
        path.alias("path"),
        label.alias("label"),
        page_salt.alias("salt"),
    )
    paths = parsed_urls.groupBy("host", "path").agg(
        count("*").alias("pages"),
        count("label").alias("labelled"),
        count_if("label").alias("bad"),
        salt_bitmask(col("salt")).alias("page_salts"),
    )
    rule_verdict = col("rule.verdict")
    label_counts = {
        "labelled": when(rule_verdict.isNull(), col("labelled")).otherwise(
            col("pages")
        ),
        "bad": coalesce((rule_verdict == BLOCK).cast("long") * col("pages"), "bad"),
    }
    paths = _with_templates(
        paths.withColumn("rule", _best_rule(rules)).withColumns(label_counts), tree
    )

    bad_share = tree.smoothed(F.sum("bad"), F.sum("labelled")).alias("bad_share")
    paths = with_group_summary(paths, ["host", "template"], ["path"], bad_share)
    tree_verdict = when(col("bad_share") >= tree.reject_from, BLOCK).otherwise(ALLOW)
    verdict = coalesce(rule_verdict, tree_verdict).alias("verdict")
    rule = col("rule.name").alias("rule")
    struct_column = get_unused_column_name(pages, "judgement")
    verdicts = paths.select(
        struct("host", "path", rule, "template", "bad_share", verdict).alias(
            struct_column
        ),
        col("page_salts").alias("salts"),
    )
    join_conditions = [
        host == col(struct_column)["host"],
        path == col(struct_column)["path"],
    ]
    return flatten_struct(
        salted_join(pages, page_salt, verdicts, join_conditions), struct_column
    )


def _best_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the `name` and `verdict` of the longest rule matching `host` and `path`, or null."""
    candidates = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        in_domain = concat(lit("."), "host").endswith(f".{rule.host.lower()}")
        fields = lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias(
            "verdict"
        )
        candidates.append(
            when(in_domain & col("path").startswith(rule.path), struct(*fields))
        )
    return coalesce(*candidates, lit(None).cast("struct<name:string,verdict:string>"))


def _with_templates(paths: DataFrame, tree: TemplateTree) -> DataFrame:
    """Add a `template` column learned from the per-path `pages`, `labelled` and `bad` counts."""
    normalized = btrim(regexp_replace("path", "/+", "/"), lit("/"))
    for pattern, placeholder in _PLACEHOLDERS.items():
        normalized = regexp_replace(normalized, pattern, placeholder)
    paths = materialise(
        paths.withColumns(
            {"segments": split(normalized, "/", tree.levels), "template": lit("")}
        )
    )
    for level in range(paths.agg(F.max(size("segments"))).first()[0] or 0):
        has_segment = size("segments") > level
        active_paths = paths.where(has_segment).withColumn(
            "segment", get("segments", level)
        )
        paths = materialise(
            _extend_templates(active_paths, tree)
            .drop("segment")
            .unionByName(paths.where(~has_segment))
        )
    return paths.drop("segments")


def _extend_templates(paths: DataFrame, tree: TemplateTree) -> DataFrame:
    """Append the branch name for each path's `segment` to its `template`."""
    node_keys = ["host", "template"]
    path_salt = salt("path")
    sums = [F.sum(name).alias(name) for name in ("pages", "labelled", "bad")]
    branches = paths.groupBy(*node_keys, "segment").agg(
        *sums, salt_bitmask(path_salt).alias("spread")
    )
    totals = F.sum("labelled").alias("node_labelled"), F.sum("bad").alias("node_bad")
    branches = with_group_summary(branches, node_keys, ["segment"], *totals)

    # Two-proportion z-test of each branch against its siblings, whose counts include the prior.
    n_bad = col("bad")
    n_labelled = col("labelled")
    sibling_labelled = col("node_labelled") - n_labelled
    rate_diff = try_divide(n_bad, n_labelled) - tree.smoothed(
        col("node_bad") - n_bad, sibling_labelled
    )
    pooled_rate = tree.smoothed(col("node_bad"), col("node_labelled"))
    inverse_sizes = try_divide(lit(1), n_labelled) + 1 / (
        sibling_labelled + tree.prior_pages
    )
    is_significant = (
        rate_diff**2 >= tree.min_z**2 * pooled_rate * (1 - pooled_rate) * inverse_sizes
    )
    band = floor(tree.smoothed(n_bad, n_labelled) * _SHARE_BANDS)
    band = when((col("pages") >= tree.min_pages) & is_significant, band).otherwise(-1)

    merged_name = concat(F.min("segment"), when(count("*") > 1, "|…").otherwise(""))
    name = when(col("band") < 0, "*").otherwise(merged_name).alias("name")
    banded = materialise(
        branches.select(*node_keys, "segment", "spread", band.alias("band"))
    )
    branch_names = with_group_summary(
        banded, [*node_keys, "band"], ["segment"], name
    ).select(
        struct(*node_keys, "segment").alias("branch"),
        "name",
        col("spread").alias("salts"),
    )
    joined = salted_join(
        paths, path_salt, branch_names, [struct(*node_keys, "segment") == col("branch")]
    )
    extended = joined.withColumn("template", concat_ws("/", "template", "name"))
    return extended.drop("branch", "name")
