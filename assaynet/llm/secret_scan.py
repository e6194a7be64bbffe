"""Detect and redact credentials using only built-in Spark functions.

Three regexes detect secrets with a known format. In addition, every long token in a known encoding
is scored by :mod:`assaynet.llm.randomness` and reported if its p-value reaches a cut-off.

Cut-offs are estimated from the whole corpus, per encoding and length band, because the tests have
far more power on long tokens than on short ones. Half of all random tokens have a p-value above 0.5
and almost no others do. This gives an estimate of the number of random tokens (Storey, 2002), and
hence of how many pass any cut-off. Any excess counts as false discoveries. Each band uses the
lowest cut-off whose false discovery rate is not significantly above the allowed rate.

Tokens are deduplicated first, since duplicates share a p-value and add no evidence.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    create_map,
    floor,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from assaynet.llm import randomness
from assaynet.llm.expressions import let, merged, replace_spans, prefix_scan, text_of
from assaynet.llm.frames import with_struct_fields

SECRET_KINDS = ("assign", "access", "hex", "random")
FALSE_DISCOVERY_RATE = 0.05
REDACTION_PLACEHOLDER = "[SECRET]"

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_CHARS = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_PATTERN = "(?<![0-9a-f])[0-9a-f]{24,}"

# Test both whole tokens and their long alphanumeric parts, such as a key at the end of a URL.
_TOKEN_PATTERN = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
_TOKEN_PART_PATTERN = "(?<![A-Za-z0-9])[A-Za-z0-9]{20,}"
_PLAIN_WORD_PATTERN = "^(?:[A-Za-z][a-z]*|[A-Z]+|[0-9]+)$"
_CANDIDATE_CUT_OFFS = (0.0001, 0.001, 0.002, 0.005, 0.01, 0.02, 0.05, 0.1, 0.2, 0.5)
# Used for unseen bands and for bands with too few tokens to justify a lower cut-off.
_DEFAULT_CUT_OFF = 0.001
_MIN_BAND_TOKENS = 50


def estimate_cut_offs(
    docs: DataFrame,
    text_col: str = "text",
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
) -> DataFrame:
    """Return the distinct token count, estimated random token count and ``cut_off`` per ``band``.

    A band is an encoding plus a half-octave length bucket, so there are at most a few hundred rows.
    Tokens are deduplicated by hash so that no secret is written to a shuffle file.
    """
    if not 0 <= false_discovery_rate < 1:
        raise ValueError("the false discovery rate must be at least 0 and below 1")
    pass_counts = {
        cut_off: count_if(col("p_value") >= cut_off) for cut_off in _CANDIDATE_CUT_OFFS
    }
    n_upper_half = pass_counts[0.5]
    # Use an upper confidence bound so that sampling noise does not hide secrets in sparse bands.
    n_random_upper_bound = 2 * F.pow(sqrt(n_upper_half + 1) + 1, 2)
    valid_cut_offs = (
        when(
            ((1 - false_discovery_rate) * count <= (1 - cut_off) * n_random_upper_bound)
            & (lit(cut_off >= _DEFAULT_CUT_OFF) | (n_upper_half >= _MIN_BAND_TOKENS)),
            cut_off,
        )
        for cut_off, count in pass_counts.items()
    )
    return (
        docs.select(inline(let(text_of(text_col), _score_tokens)))
        .select("band", xxhash64("value"), "p_value")
        .distinct()
        .groupBy("band")
        .agg(
            F.count("*").alias("n_tokens"),
            least(2 * n_upper_half, F.count("*")).alias("n_random"),
            coalesce(*valid_cut_offs).alias("cut_off"),
        )
    )


def with_secrets(
    docs: DataFrame, text_col: str = "text", bands: DataFrame | None = None
) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and exclusive ``end`` in code points.

    ``assign``  a key name such as ``password``, with a value of six characters or more
    ``access``  a cloud access key id
    ``hex``     24 or more lower-case hexadecimal digits
    ``random``  a token that passes the randomness tests

    Findings of different kinds may overlap. They are sorted by start, then by kind in the order
    above. Null or empty text has no findings. ``bands`` is the output of :func:`estimate_cut_offs`
    and is computed from ``docs`` by default. The documents are not shuffled.
    """
    secrets = let(text_of(text_col), _build_detector(docs, text_col, bands))
    return with_struct_fields(docs, struct(secrets.alias("secrets")))


def redact(
    docs: DataFrame,
    text_col: str = "text",
    bands: DataFrame | None = None,
    placeholder: str = REDACTION_PLACEHOLDER,
) -> DataFrame:
    """Replace each merged span of detected secrets with ``placeholder``. Null text stays null."""
    detect = _build_detector(docs, text_col, bands)

    def redact_text(text: Column, secrets: Column) -> Column:
        replaced = replace_spans(split(text, ""), merged(secrets), placeholder)
        return when(size(secrets) > 0, replaced).otherwise(col(text_col))

    redacted = let(
        text_of(text_col),
        lambda text: let(detect(text), lambda s: redact_text(text, s)),
    )
    return with_struct_fields(docs, struct(redacted.alias(text_col)))


def _build_detector(
    docs: DataFrame, text_col: str, bands: DataFrame | None
) -> Callable[[Column], Column]:
    bands = estimate_cut_offs(docs, text_col) if bands is None else bands
    limits = dict(bands.select("band", "cut_off").collect())
    return lambda text: _find_secrets(text, limits)


def _find_secrets(text: Column, limits: Mapping[str, float]) -> Column:
    cut_off_by_band = create_map(
        *(lit(part) for entry in limits.items() for part in entry)
    )

    def meets_cut_off(token: Column) -> Column:
        cut_off = try_element_at(
            cut_off_by_band.cast("map<string, double>"), token.band
        )
        return token.p_value >= coalesce(cut_off, lit(_DEFAULT_CUT_OFF))

    def meets_min_length(match: Column) -> Column:
        return (
            length(regexp_extract(match.value, _ASSIGNMENT_PATTERN, 2))
            >= _MIN_ASSIGNED_CHARS
        )

    def add_rank(rank: int, matches: Column) -> Column:
        return transform(
            matches,
            lambda m: struct(
                m.start.alias("start"), lit(rank).alias("rank"), m.end.alias("end")
            ),
        )

    matches_by_kind = (
        F.filter(_find_matches(text, _ASSIGNMENT_PATTERN), meets_min_length),
        _find_matches(text, _ACCESS_KEY_PATTERN),
        _find_matches(text, _HEX_PATTERN),
        F.filter(_score_tokens(text), meets_cut_off),
    )
    return transform(
        sort_array(
            concat(
                *(
                    add_rank(rank, matches)
                    for rank, matches in enumerate(matches_by_kind)
                )
            )
        ),
        lambda m: struct(
            get(lit(list(SECRET_KINDS)), m.rank).alias("kind"),
            m.start.alias("start"),
            m.end.alias("end"),
        ),
    )


def _score_tokens(text: Column) -> Column:
    """Return offsets, ``value``, ``band`` and ``p_value`` for long tokens in a known encoding."""

    def add_token_parts(tokens: Column) -> Column:
        combined = concat(tokens, _find_matches(text, _TOKEN_PART_PATTERN))
        deduplicated = let(
            sort_array(combined),
            lambda arr: F.filter(
                arr, lambda token, i: ~token.eqNullSafe(get(arr, i - 1))
            ),
        )
        return when(size(tokens) > 0, deduplicated).otherwise(tokens)

    def score_token(token: Column) -> Column:
        length_bucket = floor(2 * log2(token.end - token.start))
        return struct(
            token.start.alias("start"),
            token.end.alias("end"),
            token.value.alias("value"),
            concat_ws("/", token.encoding, length_bucket).alias("band"),
            randomness.overall_p_value(
                randomness.run_randomness_tests(token.value, token.encoding)
            ).alias("p_value"),
        )

    with_encoding = transform(
        let(_find_matches(text, _TOKEN_PATTERN), add_token_parts),
        lambda token: token.withField(
            "encoding", randomness.detect_encoding(token.value)
        ),
    )
    candidates = F.filter(
        with_encoding,
        lambda t: t.encoding.isNotNull() & ~t.value.rlike(_PLAIN_WORD_PATTERN),
    )
    return transform(candidates, score_token)


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of each regex match.

    Offsets are cumulative sums of the lengths of the matches and the gaps before them.
    """

    def add_offsets(values: Column) -> Column:
        gaps = when(size(values) > 0, F.slice(split(text, pattern), 1, size(values)))
        lengths = zip_with(
            gaps.otherwise(values), values, lambda a, b: length(a) + length(b)
        )
        return zip_with(
            prefix_scan(lengths, lambda a, b: a + b),
            values,
            lambda end, value: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)
