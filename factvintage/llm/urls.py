"""URL filters from explicit rules and a learned tree of path templates, in built-in functions only.

The paths of a host form a tree, in which variable segments become wildcards. Sibling branches
whose labels do not differ significantly are merged into one wildcard, pooling their label counts.
A template is blocked if its labels, smoothed towards those of its ancestors, are nearly all bad.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_size,
    arrays_overlap,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    lag,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract,
    regexp_replace,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    to_json,
    translate,
    try_divide,
    when,
    xxhash64,
)

from factvintage.llm.tables import join_with_skew_handling, materialize, with_fields
from factvintage.operators.joins import lookup_join

RULE_SCHEMA = "verdict string, host string, path string"
ALLOW, BLOCK = "allow", "block"

_URL = "://([^/?#]*)([^?#]*)"
# Parts of a segment that identify a page: UUIDs, long hexadecimal IDs, and numbers.
_IDENTIFIER = r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}|[0-9]+"
_WILDCARD = "*"
_URL_KEY = ["host", "path"]
_COUNT_COLUMNS = ("n_labelled", "n_bad")


def extract_host_and_path(url: Column | str) -> list[Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty without a ``://``."""
    host, path = (
        coalesce(regexp_extract(url, _URL, group), lit("")) for group in (1, 2)
    )
    uppercase = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return [
        translate(host, uppercase, uppercase.lower()).alias("host"),
        path.alias("path"),
    ]


def contains_any_word(url: Column | str, words: Sequence[str]) -> Column:
    """Return whether a URL contains any of ``words``, or null if the URL is null.

    Intended as a weak label for ``filter_urls``.
    """
    return arrays_overlap(split(lower(url), "[^a-z]+"), lit(list(words)))


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    is_bad: Column | None = None,
    min_purity: float = 0.8,
    min_support: int = 3,
    smoothing: float = 2.0,
    min_z: float = 2.0,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` for each ``url``.

    A rule (``RULE_SCHEMA``) matches URLs on its host or any subdomain by path prefix. The longest
    matching rule applies, and block rules win ties. If no rule matches, a URL is blocked when its
    template's smoothed bad-label rate is at least ``min_purity``. A page's label is its rule's
    verdict, falling back to ``is_bad``, which is null for unlabelled pages.

    A segment becomes a wildcard if fewer than ``min_support`` paths of the host have it at that
    depth. A branch is not merged if its bad-label rate differs from that of its siblings by at
    least ``min_z`` standard errors. The prior inherited from ancestor nodes has the weight of
    ``smoothing`` labels and starts at 0.5.

    A null or malformed URL has an empty host and path. Rules containing a null are ignored. URLs
    are deduplicated by host and path for counting; a URL is labelled bad if any of its rows is.
    """
    label = lit(None).cast("boolean") if is_bad is None else is_bad
    keyed_pages = pages.select(
        *extract_host_and_path("url"), label.alias("is_bad"), struct("*").alias("row")
    )
    distinct_urls = keyed_pages.groupBy(*_URL_KEY).agg(
        count("*").alias("n_rows"), bool_or("is_bad").alias("is_bad")
    )
    url_patterns = materialize(
        _with_path_patterns(_with_rules(distinct_urls, rules), min_support)
    )
    pattern_counts = materialize(
        url_patterns.groupBy("host", "shape").agg(
            count("*").alias("n_rows"),
            count("is_bad").alias("n_labelled"),
            count_if("is_bad").alias("n_bad"),
        )
    )
    templates = materialize(
        _with_purity(_merge_branches(pattern_counts, min_z), smoothing)
    )
    scored = join_with_skew_handling(
        url_patterns.withColumnRenamed("n_rows", "pages"), templates, ["host", "shape"]
    )
    scored = scored.withColumn("n_rows", col("pages")).drop("is_bad", "shape", "pages")
    learned_verdict = when(col("purity") >= min_purity, BLOCK).otherwise(ALLOW)
    output_columns = {
        **{name: col(name) for name in ("host", "path", "rule")},
        "verdict": coalesce("verdict", learned_verdict),
        **{name: col(name) for name in ("template", "purity")},
    }
    joined = join_with_skew_handling(keyed_pages, materialize(scored), _URL_KEY)
    return joined.select(with_fields("row", output_columns)).select("row.*")


def _with_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best matching ``rule`` and its ``verdict`` by joining on each host suffix."""
    suffixes = expr(
        "transform(split(host, '[.]'), (_, i) -> substring_index(host, '.', -i - 1))"
    )
    rule_lookup = rules.select(
        "verdict", col("host").alias("domain"), col("path").alias("prefix")
    )
    candidates = urls.withColumn("domain", explode(suffixes))
    rule = concat("domain", "prefix")
    priority = struct(
        length(rule), col("verdict") == BLOCK, rule.alias("rule"), "verdict"
    )
    return (
        lookup_join(candidates, rule_lookup.dropna(), ["domain"], _URL_KEY)
        .groupBy(*urls.columns)
        .agg(F.max(when(col("path").startswith(col("prefix")), priority)).alias("best"))
        .select(*urls.columns, "best.rule", "best.verdict")
        .withColumn("is_bad", coalesce(col("verdict") == BLOCK, "is_bad"))
    )


def _explode_path_segments(
    df: DataFrame, path_column: str, *count_columns: str
) -> DataFrame:
    """Explode paths into one row per ``segment``. ``step`` hashes the host, depth and segment.

    ``route`` identifies the input row, whose columns are stored in ``own`` at depth 0 only.
    Depth 0 is the root, because paths begin with a slash.
    """
    paths = df.select(
        md5(to_json(struct("*"))).alias("route"), struct("*").alias("own")
    )
    segments = paths.select(
        "*", posexplode(split(f"own.{path_column}", "/")).alias("depth", "segment")
    )
    return segments.select(
        "route",
        "depth",
        "segment",
        xxhash64("own.host", "depth", "segment").alias("step"),
        when(col("depth") == 0, col("own")).alias("own"),
        *(f"own.{name}" for name in count_columns),
    )


def _build_path_nodes(df: DataFrame, path_column: str) -> DataFrame:
    """Return each path's segments, with counts aggregated over all paths sharing the tree node."""
    node_id = bit_xor("step").over(_root_to_leaf_window())
    segments = materialize(
        _explode_path_segments(df, path_column, *_COUNT_COLUMNS).withColumn(
            "node", node_id
        )
    )
    node_totals = segments.groupBy("node").agg(
        count("*").alias("n_rows"),
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
    )
    return join_with_skew_handling(
        segments.drop(*_COUNT_COLUMNS), materialize(node_totals), ["node"]
    )


def _root_to_leaf_window() -> WindowSpec:
    return Window.partitionBy("route").orderBy("depth")


def _collect_path_values(segments: DataFrame, value: Column) -> DataFrame:
    """Aggregate to one row per path, collecting ``value`` into ``values`` in depth order."""
    values = sort_array(collect_list(struct("depth", "value")))["value"].alias("values")
    by_path = segments.withColumn("value", value).groupBy("route")
    return by_path.agg(F.max("own").alias("own"), values).select("own.*", "values")


def _with_path_patterns(urls: DataFrame, min_support: int) -> DataFrame:
    """Add ``shape``: the URL path with identifiers and rare segments replaced by wildcards."""
    masked = urls.withColumn("shape", regexp_replace("path", _IDENTIFIER, _WILDCARD))
    segments = materialize(_explode_path_segments(masked, "shape"))
    support = segments.groupBy("step").agg(count("*").alias("n_rows"))
    frequent = materialize(support.filter(col("n_rows") >= min_support))
    is_literal = col("n_rows").isNotNull() | (col("segment") == "")
    segment = when(is_literal, col("segment")).otherwise(_WILDCARD)
    paths = _collect_path_values(
        join_with_skew_handling(segments, frequent, ["step"], "left"), segment
    )
    return paths.withColumn("shape", array_join("values", "/")).drop("values")


def _merge_branches(pattern_counts: DataFrame, min_z: float) -> DataFrame:
    """Add each pattern's ``template``, using a two-proportion z-test of branch against siblings."""
    n_labelled, n_bad = map(col, _COUNT_COLUMNS)
    parent_paths, parent_labelled, parent_bad = (
        lag(name).over(_root_to_leaf_window()) for name in ("n_rows", *_COUNT_COLUMNS)
    )
    sibling_labelled = parent_labelled - n_labelled
    pooled_rate = try_divide(parent_bad, parent_labelled)
    variance = (
        pooled_rate
        * (1 - pooled_rate)
        * try_divide(parent_labelled, 1.0 * n_labelled * sibling_labelled)
    )
    rate_diff = try_divide(n_bad, n_labelled) - try_divide(
        parent_bad - n_bad, sibling_labelled
    )
    has_no_sibling = col("n_rows") == coalesce(parent_paths, "n_rows")
    keep_branch = has_no_sibling | (
        try_divide(F.abs(rate_diff), sqrt(variance)) >= min_z
    )
    segment = when(keep_branch, col("segment")).otherwise(_WILDCARD)
    paths = _collect_path_values(_build_path_nodes(pattern_counts, "shape"), segment)
    return paths.withColumn("template", array_join("values", "/")).drop("values")


def _with_purity(templates: DataFrame, smoothing: float) -> DataFrame:
    """Estimate each template's bad-label rate, smoothing from root to leaf.

    Each label is counted once, at the deepest node its path shares with the template.
    """
    paths = _collect_path_values(
        _build_path_nodes(templates, "template"), struct(*_COUNT_COLUMNS)
    )

    def exclusive_count(name: str, depth: Column) -> Column:
        return get("values", depth)[name] - coalesce(
            get("values", depth + 1)[name], lit(0)
        )

    def update_estimate(prior: Column, depth: Column) -> Column:
        n_bad = exclusive_count("n_bad", depth)
        n_labelled = exclusive_count("n_labelled", depth)
        return coalesce(
            try_divide(n_bad + smoothing * prior, n_labelled + smoothing), prior
        )

    purity = aggregate(
        sequence(lit(0), array_size("values") - 1), lit(0.5), update_estimate
    )
    return paths.select("host", "shape", "n_rows", "template", purity.alias("purity"))
