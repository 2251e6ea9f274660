"""Secret scanning for multi-part credentials, using only Spark SQL functions.

A credential often has several parts: an identifier, a secret and an endpoint. Strong matches, such
as ``password = ...``, are reported on their own. Weak matches, such as a username or a
random-looking string, are reported only when a complementary part is nearby in the same scope.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lagwood.workspace import materialize

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Detector:
    """Detects one kind of credential part by leftmost, non-overlapping matches of a Java regex.

    ``value_group`` is the capture group for the sensitive value at the end of a match. A match is
    dropped if its value is shorter than ``min_length``.
    """

    kind: str
    role: str
    pattern: str
    value_group: int = 0
    min_length: int = 1
    weak: bool = False


def _assignment_pattern(names: str, value: str = r"[A-Za-z0-9+/_.=-]+") -> str:
    return rf"""(?i)({names})["']?\x20*[:=]\x20*["']?({value})"""


_KEY_CHAR = "[A-Za-z0-9+/_-]"
_MIXED_CASE_KEY = (
    rf"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{32}})"
    rf"(?={_KEY_CHAR}*[a-z])(?={_KEY_CHAR}*[A-Z])(?={_KEY_CHAR}*[0-9]){_KEY_CHAR}+={{0,2}}"
)
_PASSCODE = _assignment_pattern(
    r"pass(?:phrase|code)?|pwd|pin|password(?=\W{1,4}\w{3,5}\b)"
)
_USER = _assignment_pattern(
    "user(?:_?name|_?id)?|login|client_?id|account(?:_?name)?", r"[\w@.+-]+"
)
_HOST = _assignment_pattern(
    "host(?:name)?|server|endpoint", r"[\w-]++(?!://)[\w.-]*(?::\d+)?"
)
_URL_HOST = r"(?i)\b[a-z][a-z0-9+]{1,15}://(?:[^\s/@]{1,256}@)?([\w.-]+(?::\d+)?)"

DETECTORS = (
    Detector(
        "assign",
        SECRET,
        _assignment_pattern("password|passwd|secret|token|api_?key"),
        2,
        6,
    ),
    Detector("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    Detector("hex", SECRET, "[0-9a-f]{24,}"),
    Detector("key", SECRET, _MIXED_CASE_KEY, weak=True),
    Detector("passcode", SECRET, rf"(?<![A-Za-z]){_PASSCODE}", 2, 3, weak=True),
    Detector(
        "userinfo", SECRET, r"://[^\s/:@]{1,128}:([^\s/@]{1,128})(?=@)", 1, weak=True
    ),
    Detector("user", IDENTIFIER, _USER, 2, 2, weak=True),
    Detector("host", ENDPOINT, _HOST, 2, 2, weak=True),
    Detector("url", ENDPOINT, _URL_HOST, 1, weak=True),
    Detector(
        "address", ENDPOINT, r"\b\d{1,3}(?:\.\d{1,3}){3}(?::\d{2,5})?\b", weak=True
    ),
)

# A scope ends at a blank line, a [section] header or a --- divider. Possessive quantifiers
# keep matching linear on long runs of spaces.
_DIVIDER = r"\[[^\]\n]{1,80}\]|-{3,}+"
_SCOPE_END = Detector(
    "scope_end", "", rf"\n[\x20\t]*+(?:{_DIVIDER})?[\x20\t\r]*+(?=\n)"
)
_TEXT_KEYS = ["doc_id", "text_key"]


def find_secrets(
    docs: DataFrame,
    *,
    detectors: Sequence[Detector] = DETECTORS,
    max_distance: int = 200,
) -> DataFrame:
    """Return one row per reported credential part.

    The columns are ``doc_id``, ``kind``, ``role``, ``weak``, ``start``, ``value_start`` and ``end``
    (zero-based code point offsets, end exclusive), ``linked_roles`` and the document's
    :func:`text_key`. Two parts are linked if exactly one is a secret, they share a scope, and they
    are at most ``max_distance`` code points apart. Strong parts are always reported, weak ones only
    if linked.

    Null texts, empty texts and empty tables produce no rows. Texts are never truncated. Duplicate
    rows are reported once; different texts with the same id, or a null id, are scanned separately.
    Parts of different kinds may overlap or start at the same offset. Other columns are ignored.
    Only offsets are shuffled or stored, never the secret values.
    """
    parts = materialize(_locate_matches(_find_matches(docs, detectors)))
    links = _links(parts, max_distance)
    joined = parts.join(links, ["text_key", "kind", "start"], "left")
    roles = F.coalesce("linked_roles", F.array().cast("array<string>")).alias(
        "linked_roles"
    )
    return joined.where(~F.col("weak") | F.col("linked_roles").isNotNull()).select(
        "doc_id",
        "kind",
        "role",
        "weak",
        "start",
        "value_start",
        "end",
        roles,
        "text_key",
    )


def text_key() -> Column:
    """Hash a document into a join key for its findings, even if its id is duplicated or null."""
    return F.xxhash64("doc_id", "text")


def _find_matches(docs: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """Return all match lengths. Context detectors run only on texts with a candidate secret."""

    def extract_matches(detector: Detector) -> Column:
        return F.regexp_extract_all("text", F.lit(detector.pattern), 0)

    primary_detectors = [d for d in detectors if d.role == SECRET or not d.weak]
    context_detectors = [
        d for d in (*detectors, _SCOPE_END) if d not in primary_detectors
    ]
    columns = {
        d: f"found_{i}" for i, d in enumerate(primary_detectors + context_detectors)
    }
    n_secrets = sum(
        (F.size(columns[d]) for d in primary_detectors if d.role == SECRET), F.lit(0)
    )
    texts = (
        docs.select("doc_id", "text")
        .where(F.col("text").isNotNull())
        .withColumns({columns[d]: extract_matches(d) for d in primary_detectors})
        .withColumns(
            {
                columns[d]: F.when(n_secrets > 0, extract_matches(d))
                for d in context_detectors
            }
        )
    )
    match_lengths = F.array(
        *(_measure_matches(d, F.col(name)) for d, name in columns.items())
    )
    return texts.withColumn("text_key", text_key()).select(
        *_TEXT_KEYS, F.inline(F.flatten(F.array_compact(match_lengths)))
    )


def _measure_matches(detector: Detector, matches: Column) -> Column:
    """Return a struct per match with its length and the gap since the previous match."""
    gaps = F.split("text", detector.pattern)
    values = F.regexp_extract_all("text", F.lit(detector.pattern), detector.value_group)
    zipped = F.arrays_zip(
        matches.alias("match"), gaps.alias("gap"), values.alias("value")
    )

    def to_struct(entry: Column, index: Column) -> Column:
        return F.struct(
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.role).alias("role"),
            F.lit(detector.weak).alias("weak"),
            index.alias("number"),
            F.length(entry["gap"]).alias("gap"),
            F.length(entry["match"]).alias("length"),
            F.length(entry["value"]).alias("value_length"),
            (F.length(entry["value"]) >= detector.min_length).alias("long_enough"),
        )

    return F.when(
        F.size(matches) > 0, F.transform(F.slice(zipped, 1, F.size(matches)), to_struct)
    )


def _locate_matches(matches: DataFrame) -> DataFrame:
    """Convert match lengths to offsets, and number the scopes within each text."""
    kind_window = Window.partitionBy(*_TEXT_KEYS, "kind").orderBy("number")
    text_window = Window.partitionBy(*_TEXT_KEYS).orderBy("start")
    is_scope_end = F.col("kind") == _SCOPE_END.kind
    return (
        matches.distinct()
        .repartition(*_TEXT_KEYS)
        .withColumn("end", F.sum(F.col("gap") + F.col("length")).over(kind_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("value_start", F.col("end") - F.col("value_length"))
        .withColumn("scope", F.count_if(is_scope_end).over(text_window))
        .where(F.col("long_enough") & ~is_scope_end)
        .select(
            *_TEXT_KEYS, "scope", "kind", "role", "weak", "start", "value_start", "end"
        )
    )


def _links(parts: DataFrame, max_distance: int) -> DataFrame:
    """Range-join secrets with non-secret parts, and collect the roles linked to each part.

    The join uses bins of ``max_distance + 1`` code points. Matches of one kind do not overlap, so
    each bin holds few parts, regardless of how many the text contains.
    """

    def bin_parts(role_filter: Column, alias: str, margin: int) -> DataFrame:
        first_bin = F.floor((F.col("start") - margin) / (max_distance + 1))
        last_bin = F.floor((F.col("end") + margin) / (max_distance + 1))
        part = F.struct("kind", "role", "start", "end").alias(alias)
        bin_id = F.explode(F.sequence(first_bin, last_bin)).alias("stretch")
        return parts.where(role_filter).select("text_key", "scope", bin_id, part)

    def build_link(src: str, dst: str) -> Column:
        return F.struct(f"{src}.kind", f"{src}.start", f"{dst}.role")

    is_secret = F.col("role") == SECRET
    distance = F.greatest("secret.start", "other.start") - F.least(
        "secret.end", "other.end"
    )
    bidirectional_links = F.array(
        build_link("secret", "other"), build_link("other", "secret")
    )
    return (
        bin_parts(is_secret, "secret", max_distance)
        .join(bin_parts(~is_secret, "other", 0), ["text_key", "scope", "stretch"])
        .where(distance <= max_distance)
        .select("text_key", F.inline(bidirectional_links))
        .groupBy("text_key", "kind", "start")
        .agg(F.array_sort(F.collect_set("role")).alias("linked_roles"))
    )
