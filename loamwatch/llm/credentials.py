"""Detect and redact credentials, classifying them by how many owners in the corpus share them.

A real key belongs to one owner, while a key from documentation is copied into many owners'
repositories. Candidates from all documents are therefore grouped by value hash and classified as:

- ``example``: shared by at least ``min_owners`` owners and ``min_repositories`` repositories;
- ``placeholder``: less common, but not random enough for a key or contains a placeholder word;
- ``live``: not widely shared, and looks random.

Only built-in Spark functions are used. Findings contain value hashes, never the raw values.
"""

import operator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loamwatch.llm.frames import row_key, temp_column_name
from loamwatch.workspace import materialize


class Detector(NamedTuple):
    """A regex rule that finds leftmost, non-overlapping matches of ``pattern``.

    Matches whose capture ``group`` is shorter than ``least`` are discarded. Matches from a
    ``certain`` detector are always reported; others are reported only if they are live and do not
    overlap a certain match. ``clue`` is a cheaper prefilter regex, which must match every text
    that ``pattern`` matches.
    """

    kind: str
    pattern: str
    clue: str
    certain: bool
    group: int = 0
    least: int = 0


_SEPARATOR = "[:=]"
_LONG_TOKEN_PATTERN = "[A-Za-z0-9+/_-]{20}"
_LEFT_BOUNDARY = "(?<![A-Za-z0-9+_-])"
_SECRET_KEYWORDS = "(?i:(password|passwd|secret|token|api_?key))"
_ASSIGNMENT_PATTERN = (
    _SECRET_KEYWORDS + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIXED_CHARS_LOOKAHEAD = r"(?=[a-z0-9+]*+[A-Z])(?=[A-Z0-9+]*+[a-z])(?=[A-Za-z+]*+\d)"
# Token prefixes used by some well-known services.
_SERVICE_PREFIXES = (
    "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk-|sk_live_|AIza|hf_|npm_"
)

DETECTORS = (
    Detector("assign", _ASSIGNMENT_PATTERN, _SEPARATOR, certain=True, group=2, least=6),
    Detector("access", "AKIA[A-Z0-9]{16,}", _LONG_TOKEN_PATTERN, certain=True),
    Detector("hex", "[0-9a-f]{24,}", _LONG_TOKEN_PATTERN, certain=True),
    Detector(
        "url",
        r"(?<=://)[^\s/:@]++:([^\s/@]{6,}+)(?=@)",
        _SEPARATOR,
        certain=False,
        group=1,
    ),
    Detector(
        "service",
        rf"{_LEFT_BOUNDARY}(?:{_SERVICE_PREFIXES})[\w-]{{20,}}",
        _LONG_TOKEN_PATTERN,
        certain=False,
    ),
    Detector(
        "jwt",
        rf"{_LEFT_BOUNDARY}eyJ[\w-]{{17,}}+\.[\w-]++\.[\w-]++",
        _LONG_TOKEN_PATTERN,
        certain=False,
    ),
    Detector(
        "random",
        rf"{_LEFT_BOUNDARY}{_MIXED_CHARS_LOOKAHEAD}[A-Za-z0-9+]{{32,}}+=*+",
        _LONG_TOKEN_PATTERN,
        certain=False,
    ),
)

# Common placeholders used instead of real keys.
_PLACEHOLDER_PATTERN = (
    "(?i)example|sample|dummy|change_?me|your|placeholder|redacted|xxxx|123456"
)


@dataclass(frozen=True)
class ScanSettings:
    """Configuration for secret scanning.

    ``owner`` and ``repository`` are SQL expressions evaluated per document; null counts as a
    distinct value. Web documents have no repository, so by default each distinct text counts as
    one. This prevents a key leaked on one mirrored page from being classified as an example.
    """

    owner: str = "source"
    repository: str = "text"
    min_owners: int = 3
    min_repositories: int = 5
    min_bits_per_char: float = 2.5
    detectors: tuple[Detector, ...] = DETECTORS


def with_secret_findings(
    documents: DataFrame,
    settings: ScanSettings = ScanSettings(),
    output_col: str = "secrets",
) -> DataFrame:
    """Scan each document's full text and add or replace ``output_col`` with an array of findings.

    Findings are sorted by start offset, then by detector. Each has ``start`` and ``end``
    (zero-based code point offsets, end exclusive), the byte offsets ``first_byte`` and
    ``end_byte``, ``kind``, ``certain``, ``value_sha256``, the ``owners`` and ``repositories``
    counts, and the ``verdict``. Null or empty text has no findings. Duplicate rows get the same
    findings and do not increase the counts.
    """
    join_key = temp_column_name()
    findings_df = _build_findings(_find_candidates(documents, settings), settings).toDF(
        join_key, output_col
    )
    keyed_df = documents.drop(output_col).withColumn(join_key, row_key())
    joined_df = keyed_df.join(
        materialize(findings_df, "findings"), join_key, "left"
    ).drop(join_key)
    return joined_df.withColumn(output_col, F.coalesce(output_col, F.array()))


def redact_secrets(
    documents: DataFrame, settings: ScanSettings = ScanSettings()
) -> DataFrame:
    """Replace live secrets with ``[SECRET]`` and all other findings with ``[EXAMPLE]``.

    All rows and columns are preserved, and overlapping findings share one marker. Only texts that
    match a detector are shuffled; the rest, including nulls, pass through unchanged.
    """
    findings_col = temp_column_name()
    bytes_col = temp_column_name()
    has_match = _matches_any_detector(settings.detectors)
    scanned_df = with_secret_findings(
        materialize(documents.where(has_match), "suspects"), settings, findings_col
    )
    text_bytes = F.col(bytes_col)

    def redact_segment(finding: Column) -> Column:
        prefix = F.substring(
            text_bytes, finding.covered + 1, finding.first_byte - finding.covered
        )
        marker = F.when(finding.verdict == "live", "[SECRET]").otherwise("[EXAMPLE]")
        return F.when(
            finding.first_byte >= finding.covered,
            F.concat(prefix.cast("string"), marker),
        )

    max_end_byte = F.zeroifnull(F.array_max(F.col(findings_col).end_byte))
    suffix = F.substring(text_bytes, max_end_byte + 1, F.length(text_bytes)).cast(
        "string"
    )
    redacted_df = (
        scanned_df.withColumn(bytes_col, F.col("text").cast("binary"))
        .withColumn(
            "text", F.concat_ws("", F.transform(findings_col, redact_segment), suffix)
        )
        .drop(findings_col, bytes_col)
    )
    return documents.where(~has_match).union(redacted_df)


def _matches_any_detector(detectors: tuple[Detector, ...]) -> Column:
    """Return whether any detector matches the text, evaluating each shared prefilter only once."""
    text, checks_by_prefilter = F.col("text"), {}
    for detector in detectors:
        checks_by_prefilter.setdefault(detector.clue, []).append(
            text.rlike(detector.pattern)
        )
    conditions = [
        text.rlike(prefilter) & reduce(operator.or_, checks)
        for prefilter, checks in checks_by_prefilter.items()
    ]
    return F.coalesce(reduce(operator.or_, conditions), F.lit(False))


def _find_candidates(documents: DataFrame, settings: ScanSettings) -> DataFrame:
    """Return one row per detector match, with the document key and owner and repository hashes.

    Splitting the text on a pattern yields the gaps between matches, whose lengths are later used
    to compute match offsets.
    """

    def extract_matches(detector_index: int, detector: Detector) -> Column:
        pattern = F.lit(detector.pattern)
        full_matches = F.regexp_extract_all("text", pattern, 0)
        parts = F.arrays_zip(
            F.slice(F.split("text", pattern), 1, F.size(full_matches)).alias("gap"),
            full_matches.alias("whole"),
            F.regexp_extract_all("text", pattern, detector.group).alias("value"),
        )
        return F.transform(
            parts,
            lambda part, match_index: F.struct(
                F.lit(detector_index).alias("detector"),
                F.lit(detector.kind).alias("kind"),
                F.lit(detector.certain).alias("certain"),
                (F.length(part.value) >= detector.least).alias("counts"),
                match_index.alias("number"),
                part.alias("part"),
            ),
        )

    all_matches = F.concat(
        *(
            extract_matches(*indexed_detector)
            for indexed_detector in enumerate(settings.detectors)
        )
    )
    return documents.where(_matches_any_detector(settings.detectors)).select(
        row_key().alias("key"),
        F.xxhash64(F.expr(settings.owner)).alias("owner"),
        F.xxhash64(F.expr(settings.repository)).alias("repository"),
        F.inline(all_matches),
    )


def _is_likely_live_secret(value: Column, settings: ScanSettings) -> Column:
    """Return whether a value has letters and digits, high entropy and no placeholder words."""

    def add_entropy_term(acc: Column, char: Column) -> Column:
        probability = 1 - F.length(F.replace(value, char)) / F.length(value)
        return acc - F.zeroifnull(probability * F.log2(probability))

    printable_chars = F.transform(
        F.sequence(F.lit(0x21), F.lit(0x7E)), lambda code: F.char(code)
    )
    entropy = F.aggregate(printable_chars, F.lit(0.0), add_entropy_term)
    has_letters_and_digits = value.rlike("[A-Za-z]") & value.rlike("[0-9]")
    return (
        has_letters_and_digits
        & ~value.rlike(_PLACEHOLDER_PATTERN)
        & (entropy >= settings.min_bits_per_char)
    )


def _build_findings(candidates_df: DataFrame, settings: ScanSettings) -> DataFrame:
    """Return the array of reportable findings for each document ``key`` that has any."""
    value = F.col("part.value")
    full_match = F.col("part.whole")
    gap_and_match = F.concat("part.gap", full_match)
    matches_df = materialize(
        candidates_df.withColumns(
            {
                "value_sha256": F.sha2(value, 256),
                "looks_live": _is_likely_live_secret(value, settings),
                "chars": F.length(full_match),
                "bytes": F.octet_length(full_match),
                "step_chars": F.length(gap_and_match),
                "step_bytes": F.octet_length(gap_and_match),
            }
        ).drop("part"),
        "matches",
    )
    ownership_df = materialize(
        matches_df.where("counts")
        .groupBy("value_sha256")
        .agg(
            F.count_distinct("owner").alias("owners"),
            F.count_distinct("repository").alias("repositories"),
        ),
        "owners",
    )
    meets_min_owners = F.col("owners") >= settings.min_owners
    is_example = meets_min_owners & (F.col("repositories") >= settings.min_repositories)
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    classified_df = (
        _locate_matches(matches_df)
        .join(ownership_df, "value_sha256")
        .withColumn("verdict", verdict)
    )

    preceding_window = _text_order_window().rowsBetween(Window.unboundedPreceding, -1)
    fields = [
        "start",
        "detector",
        "end",
        "first_byte",
        "end_byte",
        "covered",
        "kind",
        "certain",
    ]
    finding = F.struct(*fields, "value_sha256", "owners", "repositories", "verdict")
    return (
        _filter_reportable(classified_df)
        .withColumn("covered", F.zeroifnull(F.max("end_byte").over(preceding_window)))
        .groupBy("key")
        .agg(F.array_sort(F.collect_list(finding)))
    )


def _locate_matches(matches_df: DataFrame) -> DataFrame:
    """Deduplicate matches and compute their offsets from a running sum of gap and match lengths."""
    running_window = Window.partitionBy("key", "detector").orderBy("number")
    end, end_byte = (
        F.sum(step_col).over(running_window).cast("int")
        for step_col in ("step_chars", "step_bytes")
    )
    return (
        matches_df.drop("owner", "repository")
        .distinct()
        .withColumns({"end": end, "end_byte": end_byte})
        .withColumns(
            {"start": F.expr("end - chars"), "first_byte": F.expr("end_byte - bytes")}
        )
        .where("counts")
    )


def _text_order_window() -> WindowSpec:
    return Window.partitionBy("key").orderBy("start", "detector")


def _filter_reportable(classified_df: DataFrame) -> DataFrame:
    """Keep all ``certain`` matches, plus live matches that do not overlap any of them."""
    reverse_window = Window.partitionBy("key").orderBy(
        F.desc("start"), F.desc("detector")
    )
    last_end = F.max(F.when(F.col("certain"), F.col("end"))).over(_text_order_window())
    next_start = F.min(F.when(F.col("certain"), F.col("start"))).over(reverse_window)
    overlaps = F.coalesce(
        (last_end > F.col("start")) | (next_start < F.col("end")), F.lit(False)
    )
    return classified_df.withColumn("overlaps", overlaps).where(
        F.col("certain") | ((F.col("verdict") == "live") & ~F.col("overlaps"))
    )
