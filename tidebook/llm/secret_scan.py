"""Detect credentials in documents using three regex patterns and randomness tests on every long token.

A corpus has millions of long identifiers, and some look random by chance. Tokens are therefore flagged with the
Benjamini-Hochberg procedure (1995) over the whole corpus, which controls the false discovery rate. It runs separately
for each encoding and length bucket, because the tests have little power on short tokens, and a large number of those
should not mask a long key. Only built-in functions are used, and no text is shuffled.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm import randomness
from tidebook.llm.frames import bind_once, text_of
from tidebook.operators.ordering import with_running_totals
from tidebook.sources.folders import materialize

# Span kinds, in tie-break order for spans with the same start offset.
SECRET_KINDS = ("assign", "access", "hex", "random")

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 12
_ACCESS_KEY_PATTERN = r"AKIA[A-Z0-9]{14,}"
_HEX_PATTERN = r"[0-9a-f]{16,}"
_TOKEN_CHAR_PATTERN = r"[A-Za-z0-9+/_-]"


def scan_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    significance_level: float = 0.002,
    min_length: int = 20,
) -> DataFrame:
    """Return each row's `doc_id` and `spans`: `kind`, `start` and `end` (0-based code point offsets, end exclusive).

    `assign` is a password, secret, token or API key that is assigned a value of 12 or more characters, `access` is a
    cloud access key, and `hex` is 16 or more lowercase hex digits. `random` is a token of at least `min_length`
    characters flagged by the randomness tests. Spans of different kinds may overlap; they are sorted by start and kind.

    Null and empty texts have no spans. Duplicate rows and rows with a null id each get their own result.
    """
    text = text_of()
    assignments = F.filter(
        _find_matches(text, _ASSIGNMENT_PATTERN),
        lambda match: F.length(F.regexp_extract(match.string, _ASSIGNMENT_PATTERN, 2))
        >= _MIN_ASSIGNED_VALUE_LENGTH,
    )
    matches_by_kind = {
        "assign": assignments,
        "access": _find_matches(text, _ACCESS_KEY_PATTERN),
        "hex": _find_matches(text, _HEX_PATTERN),
    }

    def score_match(match: Column) -> Column:
        def build_candidate(results: Column) -> Column:
            length_bucket = F.floor(2 * F.log2(match.end - match.start))
            family = F.concat_ws(" ", results.encoding, length_bucket)
            return F.when(
                results.isNotNull(),
                match.withField("family", family).withField(
                    "p_value", results.ordinary
                ),
            )

        return bind_once(
            randomness.run_randomness_tests(match.string, significance_level),
            build_candidate,
        )

    tokens = _find_matches(
        text, f"(?<!{_TOKEN_CHAR_PATTERN}){_TOKEN_CHAR_PATTERN}{{{min_length},}}"
    )
    candidates = F.transform(
        F.array_compact(F.transform(tokens, score_match)),
        lambda candidate: candidate.dropFields("string"),
    )
    pattern_spans = F.concat(
        *[_matches_to_spans(matches, kind) for kind, matches in matches_by_kind.items()]
    )
    scanned_docs = materialize(
        docs.select(
            "doc_id", pattern_spans.alias("patterned"), candidates.alias("candidates")
        )
    )

    thresholds = _compute_fdr_thresholds(
        scanned_docs.select(F.inline("candidates")), false_discovery_rate
    )
    flagged = F.filter(
        "candidates",
        lambda candidate: candidate.p_value
        <= F.try_element_at(thresholds, candidate.family),
    )
    sorted_spans = F.sort_array(
        F.concat("patterned", _matches_to_spans(flagged, "random"))
    )

    def resolve_kind_name(span: Column) -> Column:
        return F.struct(
            F.lit(list(SECRET_KINDS))[span.kind].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return scanned_docs.select(
        "doc_id", F.transform(sorted_spans, resolve_kind_name).alias("spans")
    )


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `string` of all leftmost matches, deriving offsets from match and gap lengths."""

    def build_match(string: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(string)).alias("start"),
            end.alias("end"),
            string.alias("string"),
        )

    def add_offsets(strings: Column) -> Column:
        gaps = F.when(
            F.size(strings) > 0, F.slice(F.split(text, pattern), 1, F.size(strings))
        ).otherwise(strings)
        segment_lengths = F.zip_with(
            gaps, strings, lambda gap, string: F.length(gap) + F.length(string)
        )
        return F.zip_with(
            strings, bind_once(segment_lengths, _prefix_sums), build_match
        )

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums by doubling in O(n log n). Appending one sum at a time would copy the array on each step."""

    def add_shifted_sums(sums: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int")),
        numbers,
        add_shifted_sums,
    )


def _matches_to_spans(matches: Column, kind: str) -> Column:
    kind_index = F.lit(SECRET_KINDS.index(kind)).alias("kind")
    return F.transform(
        matches,
        lambda match: F.struct(
            match.start.alias("start"), kind_index, match.end.alias("end")
        ),
    )


def _compute_fdr_thresholds(
    candidates: DataFrame, false_discovery_rate: float
) -> Column:
    """Map each family to its largest significant p-value. The map is small: 5 encodings and under 64 length buckets.

    P-values are ranked without rounding, since a single key must meet the rate divided by the size of its family.
    """
    counts = candidates.groupBy("family", "p_value").count()
    ranked = with_running_totals(
        counts, ["p_value"], {"strings": F.col("count")}, ["family"]
    )
    is_significant = F.col("p_value") * F.col(
        "strings_total"
    ) <= false_discovery_rate * (F.col("strings_before") + F.col("count"))
    thresholds = (
        ranked.where(is_significant).groupBy("family").agg(F.max("p_value")).collect()
    )
    return F.create_map(*[F.lit(item) for row in thresholds for item in row]).cast(
        "map<string, double>"
    )
