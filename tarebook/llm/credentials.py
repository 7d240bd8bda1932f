"""Secret detection, including multi-part credentials.

Some spans are high-confidence matches. Others, such as high-entropy tokens, usernames and hosts,
are common in harmless text. A low-confidence candidate is reported only if a complementary part
appears nearby in the same scope: a secret requires an identifier or an endpoint, and vice versa.
Scopes are delimited by blank lines, `[section]` headers and `---` lines.
"""

import math
import re
from bisect import bisect_right
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarebook.llm.batches import apply_kernel, clean_text_column
from tarebook.llm.spans import Finder, Span, coverage_mask, find_spans
from tarebook.operators.sizing import checkpoint

HIGH_CONFIDENCE_KINDS = ("assign", "access", "hex")
KINDS = (*HIGH_CONFIDENCE_KINDS, "identifier", "secret", "endpoint")

# Credential role of each high-confidence kind. Low-confidence kinds are named after their role.
_ROLES = {"assign": "secret", "access": "identifier", "hex": "secret"}
_MIN_TOKEN_ENTROPY = 3.7
_MIN_CASE_CHANGE_RATIO = 0.3
_SCOPE_BREAK = re.compile(r"\n[ \t]*(?:\[[^\[\]\n]*\]|---+)?\r?(?=\n)")
_CHARACTER_RUN = re.compile(r"[A-Z][a-z]*|[a-z]+|[0-9]+")
_MAIL_DOMAIN = re.compile(r"[\w.-]+\.[A-Za-z]{2,}[.-]*")
_PARTS_SCHEMA = "parts ARRAY<STRUCT<kind: STRING, start: LONG, end: LONG, role: STRING, scope: INT>>"

_ASSIGNMENT_OPERATOR = r"""["']? *[:=] *["']?"""
_ASSIGNMENT = rf"(?:password|passwd|secret|token|api_?key){_ASSIGNMENT_OPERATOR}([A-Za-z0-9+/_.=-]+)"


def _looks_random(match: re.Match) -> bool:
    """Distinguish keys from long words, names or paths by entropy and frequent case changes."""
    token = match[0]
    char_probs = (count / len(token) for count in Counter(token).values())
    return (
        token not in (token.lower(), token.upper())
        and len(_CHARACTER_RUN.findall(token)) >= _MIN_CASE_CHANGE_RATIO * len(token)
        and -sum(prob * math.log2(prob) for prob in char_probs) >= _MIN_TOKEN_ENTROPY
    )


def _is_host(match: re.Match) -> bool:
    """Distinguish a host from an email domain, which has no scheme, password or port."""
    text, at_index = match.string, match.start() - 1
    if text[at_index] != "@" or not _MAIL_DOMAIN.fullmatch(match[0]):
        return True
    userinfo = text[max(text.rfind("@", 0, at_index), 0) : at_index + 1].rsplit(
        maxsplit=1
    )[-1]
    return ":" in userinfo or userinfo.count("@") > 1


def _make_finder(kind: str, pattern: str, validator=bool) -> Finder:
    return Finder(kind, re.compile(pattern, re.ASCII), pattern, validator)


def _make_setting_finder(kind: str, key_pattern: str, min_length: int) -> Finder:
    """Build a finder for an optionally prefixed key set to at least `min_length` characters."""
    value_pattern = rf"""[^\t-\r "',;]{{{min_length},}}"""
    pattern = (
        rf"(?i)(?<![a-z0-9])(?:{key_pattern}){_ASSIGNMENT_OPERATOR}{value_pattern}"
    )
    return Finder(
        kind,
        re.compile(pattern, re.ASCII),
        rf"(?i)(?:{key_pattern}){_ASSIGNMENT_OPERATOR}",
    )


# When low-confidence candidates overlap, the finder listed first takes precedence.
_FINDERS = (
    _make_finder("assign", f"(?i){_ASSIGNMENT}", lambda match: len(match[1]) >= 6),
    _make_finder("access", r"AKIA[A-Z0-9]{16,}"),
    _make_finder("hex", r"[0-9a-f]{24,}"),
    Finder("identifier", re.compile(r"(?<=://)[\w.%+-]+(?=:[^\s@/]+@)"), "://"),
    Finder("secret", re.compile(r"(?<=\w:)[^\s:@/]{3,}(?=@\w)"), ":[^ :@/]{3,}@"),
    Finder(
        "endpoint",
        re.compile(r"(?:(?<=://)|(?<=@))[\w.-]+(?::[0-9]+)?"),
        "://|@",
        _is_host,
    ),
    _make_finder("identifier", r"\b(?:ASIA|AIDA|AROA)[A-Z0-9]{16}\b"),
    _make_setting_finder(
        "identifier",
        r"(?:(?:access_?)?key|client|app|account)_?id|user(?:name)?|login",
        3,
    ),
    _make_setting_finder(
        "secret",
        r"(?:secret_?(?:access_?)?|private_?|account_?)key|pwd|pass(?:phrase)?",
        4,
    ),
    _make_setting_finder("secret", r"password|passwd", 4),
    _make_setting_finder("endpoint", r"host(?:name)?|server|endpoint", 4),
    _make_finder("secret", r"[A-Za-z0-9+/_-]{24,}={0,2}", _looks_random),
)


def scan_secrets(docs: DataFrame, max_distance: int = 300) -> DataFrame:
    """Scan each `(doc_id, text)` row for secrets and return its `doc_id` and `findings`.

    Findings are `(start, kind, end, role, linked)` structs with offsets in code points, sorted by
    start and then in `KINDS` order. A finding is `linked` if a complementary part in the same scope
    is at most `max_distance` characters away. `HIGH_CONFIDENCE_KINDS` are always reported; other
    kinds are reported only if linked.

    Null and empty texts have no findings, and long texts are never truncated. Rows are scanned
    separately even if their IDs are duplicated or null. Other columns are ignored.
    """
    parts_col = apply_kernel(
        docs.sparkSession, _find_candidates, _PARTS_SCHEMA, clean_text_column()
    )
    candidates_df = checkpoint(
        docs.select("doc_id", parts_col.alias("found")).selectExpr(
            "monotonically_increasing_id() AS row", "doc_id", "found.parts"
        )
    )
    exploded_df = candidates_df.selectExpr("row", "doc_id", "inline_outer(parts)")
    is_reported = F.col("kind").isin(*HIGH_CONFIDENCE_KINDS) | F.col("linked")
    kind_order = F.array_position(F.lit(list(KINDS)), F.col("kind")).alias("place")
    finding = F.struct("start", kind_order, "kind", "end", "role", "linked")
    findings = F.sort_array(F.collect_list(F.when(is_reported, finding)))
    return (
        _with_links(exploded_df.repartition("row"), max_distance)
        .groupBy("row", "doc_id")
        .agg(F.transform(findings, lambda x: x.dropFields("place")).alias("findings"))
        .drop("row")
    )


def _with_links(parts_df: DataFrame, max_distance: int) -> DataFrame:
    """Add a `linked` flag for parts with a complementary part nearby in the same scope.

    This interval join uses a window scan in each direction to find the nearest complementary part,
    so a scope with many parts needs only a sort rather than pairwise comparisons.
    """

    def nearest_offset_expr(agg_template: str, direction: str) -> str:
        window = f"OVER (PARTITION BY row, scope ORDER BY start {direction})"
        secret_agg, other_agg = (
            agg_template.format(f"role {op} 'secret'") for op in ("=", "<>")
        )
        return f"if(role = 'secret', {other_agg} {window}, {secret_agg} {window})"

    gap_before = f"start - {nearest_offset_expr('max(if({}, end, NULL))', 'ASC')}"
    gap_after = f"{nearest_offset_expr('min(if({}, start, NULL))', 'DESC')} - end"
    is_linked = f"coalesce(least({gap_before}, {gap_after}) <= {max_distance:d}, false)"
    return parts_df.withColumn("linked", F.expr(is_linked))


def _find_candidates(texts: pa.Array) -> list[list]:
    candidates = [[] for _ in range(len(texts))]
    for row, spans in find_spans(texts, _FINDERS).items():
        text = texts[row].as_py()
        scope_breaks = [match.start() for match in _SCOPE_BREAK.finditer(text)]
        candidates[row] = [
            (
                *span,
                _ROLES.get(span.kind, span.kind),
                bisect_right(scope_breaks, span.start),
            )
            for span in _drop_overlapping_spans(spans, len(text))
        ]
    return [candidates]


def _drop_overlapping_spans(spans: list[Span], text_length: int) -> list[Span]:
    """Keep all high-confidence spans, then add others in order unless they overlap a kept span."""
    selected = [span for span in spans if span.kind in HIGH_CONFIDENCE_KINDS]
    covered = coverage_mask(selected, text_length)
    for span in spans:
        if not covered[span.start : span.end].any():
            covered[span.start : span.end] = True
            selected.append(span)
    return selected
