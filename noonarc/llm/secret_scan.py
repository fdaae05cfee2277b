"""Secret detection using regex patterns and randomness tests on long tokens, with false discovery rate control.

Benign tokens occasionally pass the randomness tests, and shorter ones do so more often. Tokens are therefore
stratified by encoding and length bucket, and counted by score. ``false_discoveries`` fits a null distribution to each
stratum's histogram, and the highest score that meets the target false discovery rate becomes that stratum's threshold.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from noonarc.llm.documents import select_texts
from noonarc.llm.false_discoveries import find_score_threshold, p_value_to_score
from noonarc.llm.randomness import ALPHABETS, infer_encoding, randomness_p_value
from noonarc.llm.tasks import map_rows
from noonarc.workspace import new_folder_path

# Known secret formats: a regex whose last group captures the secret, and the secret's minimum length.
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f][0-9a-f]{15,})", 16),
}
RANDOM_KIND = "random"
SECRET_KINDS = [*SECRET_PATTERNS, RANDOM_KIND]
TOKEN_CHAR_PATTERN = "[A-Za-z0-9+/_-]"
SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
SCORED_TOKENS_SCHEMA = (
    "ARRAY<STRUCT<token: BIGINT, stratum: STRING, score: INT, start: INT, end: INT>>"
)


def find_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.05,
    min_token_chars: int = 16,
    min_token_bits: int = 80,
    values_only: bool = False,
) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``: ``kind, start, end`` in code points, sorted by start and kind.

    Pattern matches are always reported. A token that passes the randomness tests is reported as ``random``, even if it
    also matches a pattern. Null or empty texts have no spans, and long texts are scanned in full. Duplicate rows
    are preserved.

    Args:
        false_discovery_rate: Expected fraction of false positives among the distinct tokens reported as ``random``.
        min_token_bits: Skip tokens whose alphabet and length allow fewer bits of entropy. No test can distinguish a
            timestamp or a 64-bit counter from a key of the same size, so the rate cannot be controlled for those.
        values_only: Report only the value of an assignment such as ``token = ...`` instead of the whole match.
    """
    if min_token_chars < 2 or min_token_bits < 1:
        raise ValueError("The tests need two characters and one bit")
    token_pattern = re.compile(
        f"(?<!{TOKEN_CHAR_PATTERN}){TOKEN_CHAR_PATTERN}{{{min_token_chars},}}"
    )

    def scan(text: str) -> tuple[list, list]:
        return list(find_pattern_spans(text, values_only)), list(
            _score_candidate_tokens(token_pattern.finditer(text), min_token_bits)
        )

    scanned = new_folder_path(
        map_rows(
            select_texts(docs),
            scan,
            ["text"],
            f"spans {SPANS_SCHEMA}, tested {SCORED_TOKENS_SCHEMA}",
        )
    )
    thresholds = compute_score_thresholds(
        scanned.select(F.inline("tested")), false_discovery_rate
    )
    threshold_map = F.create_map(
        *(F.lit(part) for entry in thresholds.items() for part in entry)
    ).cast("map<string,int>")
    random_tokens = F.filter(
        "tested", lambda t: t.score <= F.try_element_at(threshold_map, t.stratum)
    )
    random_spans = F.transform(
        random_tokens, lambda t: F.struct(F.lit(RANDOM_KIND), t.start, t.end)
    ).cast(SPANS_SCHEMA)
    return scanned.select(
        "doc_id",
        F.array_sort(F.concat("spans", random_spans), _compare_spans).alias("spans"),
    )


def compute_score_thresholds(
    scored_tokens: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the maximum score to report for each stratum that has one, counting distinct tokens only.

    The collected counts cover the whole corpus but have only one row per encoding, length bucket and score.
    """
    distinct_tokens = scored_tokens.select("stratum", "score", "token").distinct()
    histograms = defaultdict(dict)
    for stratum, score, count in (
        distinct_tokens.groupBy("stratum", "score").count().collect()
    ):
        histograms[stratum][score] = count
    return {
        stratum: score
        for stratum, counts in histograms.items()
        if (
            score := find_score_threshold(
                counts, int(stratum.partition("/")[2]), false_discovery_rate
            )
        )
        is not None
    }


def find_pattern_spans(
    text: str, values_only: bool = False
) -> Iterator[tuple[str, int, int]]:
    """Yield each pattern's leftmost non-overlapping matches whose secret meets the minimum length."""
    for kind, (pattern, min_length) in SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[match.lastindex]) >= min_length:
                yield kind, *match.span(match.lastindex if values_only else 0)


def _score_candidate_tokens(
    matches: Iterator[re.Match], min_bits: int
) -> Iterator[tuple]:
    """Yield candidate keys as ``SCORED_TOKENS_SCHEMA`` entries.

    Length buckets grow by a factor of sqrt(2) and are labelled by their lower bound in bits.
    """
    for match in matches:
        encoding = infer_encoding(match[0])
        if (
            encoding
            and (bits := len(match[0]) * math.log2(len(ALPHABETS[encoding])))
            >= min_bits
        ):
            bucket = round(
                min_bits * 2 ** (math.floor(2 * math.log2(bits / min_bits)) / 2)
            )
            token_hash = xxhash.xxh3_64_intdigest(match[0].encode()) - 2**63
            yield token_hash, f"{encoding}/{bucket}", p_value_to_score(
                randomness_p_value(match[0], encoding)
            ), *match.span()


def _compare_spans(left: Column, right: Column) -> Column:
    kind_order = F.array_position(F.lit(SECRET_KINDS), left.kind) - F.array_position(
        F.lit(SECRET_KINDS), right.kind
    )
    return F.when(left.start != right.start, left.start - right.start).otherwise(
        kind_order.cast("int")
    )
