"""Secret scanning: detect credentials in text and use ownership counts to distinguish leaks from examples.

Regex patterns find candidates, then distinct owners and repositories are counted per candidate hash across the
corpus. A value shared by many unrelated owners is treated as an ``example`` copied from documentation. A value with
few owners is ``live`` if it looks random, and a ``placeholder`` otherwise. Candidates of the base kinds are always
reported. The extended kinds improve recall, and are reported only if live and not covered by another match. Only
hashes of the values are counted or stored, and rows without a candidate are never shuffled.

Positions are zero-based code point offsets with exclusive ends. Null and empty texts have no findings, and long texts
are not truncated. Each row gets the findings for its own text, regardless of its id. Duplicate rows do not increase
the counts, and all rows with a null owner count as one owner. Empty input produces empty output. Columns other than
``doc_id``, ``text`` and the configured owner and repository columns are ignored.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from latewatch.llm.corpus import row_key, text_column, unique_column_name
from latewatch.operators.sizing import fits_broadcast
from latewatch.sources.scratch import materialize

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretKind:
    """A detection rule. Group 1 of ``pattern`` captures the secret; secrets shorter than ``min_length`` are skipped."""

    name: str
    pattern: str
    min_length: int = 0


BASE_KINDS = (
    SecretKind(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    SecretKind("access", r"(AKIA[A-Z0-9]{16,})"),
    SecretKind("hex", r"([0-9a-f]{24,})"),
)
# The vendor pattern matches the documented token prefixes of common services.
EXTENDED_KINDS = (
    SecretKind(
        "vendor",
        r"\b((?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza|hf_|npm_)[\w-]{16,})",
    ),
    SecretKind("web_token", r"\b(eyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,})"),
    SecretKind(
        "private_key",
        r"PRIVATE KEY-----\s+([A-Za-z0-9+/=]{16,}(?:\s+[A-Za-z0-9+/=]+)*)\s+-----END",
    ),
    SecretKind("url_password", r"://[^\s:/@]+:([^\s/@]{6,})@"),
    SecretKind("bearer", r"\b[Bb]earer +([\w+/.=-]{16,})"),
    SecretKind("opaque", r"\b([A-Za-z0-9]{32,})"),
)

_ANY_KIND = "|".join(kind.pattern for kind in (*BASE_KINDS, *EXTENDED_KINDS))
_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "match_start": pa.int64(),
            "digest": pa.string(),
            "looks_live": pa.bool_(),
        }
    )
)
_PLACEHOLDER = re.compile(
    r"example|sample|dummy|changeme|placeholder|your[_-]|x{5}|0{6}|123456",
    re.IGNORECASE,
)
_MIN_BITS_PER_CHARACTER = 2.5


@dataclass(frozen=True)
class OwnershipConfig:
    """The owner and repository column names, and the thresholds for classifying a value as an example.

    An example has at least ``many_owners`` owners, or multiple owners and at least ``many_repositories`` repositories.
    A value with a single owner is never an example. By default, each document counts as its own repository.
    """

    owner: str = "source"
    repository: str = "doc_id"
    many_owners: int = 5
    many_repositories: int = 50


def scan_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, sorted by start offset and then by kind declaration order.

    A finding contains its ``kind``, ``start`` and ``end``, the value's ``digest``, ``n_owners`` and
    ``n_repositories``, the ``verdict``, and a ``reported`` flag. ``match_start`` is the start of the full match,
    including any prefix such as the variable name in an assignment.
    """
    candidates = _scan_candidates(docs, ownership)
    flagged = (
        candidates.where("size(candidates) > 0")
        .select("row")
        .join(_build_findings(candidates, ownership), "row")
    )
    clean = candidates.where("size(candidates) = 0").select("row", F.array())
    return flagged.union(clean).select("row.doc_id", "findings")


def redact_secrets(
    docs: DataFrame, ownership: OwnershipConfig = OwnershipConfig()
) -> DataFrame:
    """Replace every reported secret in ``text`` with ``REDACTED``, preserving all rows and columns of ``docs``."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(texts, span_lists.to_pylist())
        return pa.array(
            [
                _redact_spans(text.as_py(), spans) if spans else None
                for text, spans in pairs
            ],
            pa.string(),
        )

    @F.arrow_udf("boolean")
    def has_candidate(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, _ANY_KIND)

    def apply_redactions(df: DataFrame) -> DataFrame:
        joined = df.join(findings, row_key(df) == findings["row"], "left").select(
            df["*"], findings[spans_col]
        )
        # Only send texts that contain secrets to the Python worker.
        redacted_text = redact(
            F.when(F.col(spans_col).isNotNull(), text_column(joined)), F.col(spans_col)
        )
        return joined.withColumn(
            "text", F.coalesce(redacted_text, joined["text"])
        ).drop(spans_col)

    spans_col = unique_column_name(docs, "secrets")
    findings = _build_findings(_scan_candidates(docs, ownership), ownership)
    findings = materialize(
        findings.select("row", reported(F.col("findings")).alias(spans_col))
    )
    if fits_broadcast(findings):
        return apply_redactions(docs)
    # A non-broadcast join would shuffle every text. Rerun the regex so rows without candidates bypass the join.
    is_flagged = has_candidate(text_column(docs))
    return docs.where(~is_flagged).union(apply_redactions(docs.where(is_flagged)))


def reported(findings: Column) -> Column:
    """Return the ``kind``, ``start`` and ``end`` of each reported finding."""
    filtered = F.filter(findings, lambda finding: finding.reported)
    return F.transform(
        filtered,
        lambda x: F.struct(*(x[name].alias(name) for name in ("kind", "start", "end"))),
    )


def reported_matches(findings: Column) -> Column:
    """Like ``reported``, but base kinds span the full match. Sorted by that start, then by kind declaration order."""
    kind_names = [kind.name for kind in (*BASE_KINDS, *EXTENDED_KINDS)]

    def to_span(finding: Column) -> Column:
        rank = F.array_position(F.lit(kind_names), finding.kind)
        start = F.when(rank <= len(BASE_KINDS), finding.match_start).otherwise(
            finding.start
        )
        return F.struct(
            start.alias("start"),
            rank.alias("rank"),
            finding.kind.alias("kind"),
            finding.end.alias("end"),
        )

    return F.sort_array(
        F.transform(F.filter(findings, lambda finding: finding.reported), to_span)
    )


def find_candidates(text: str) -> list[dict]:
    """Return each kind's leftmost non-overlapping matches, skipping extended-kind matches inside an earlier match."""
    matches = sorted(
        (match.start(1), rank, match.end(1), kind.name, match.start())
        for rank, kind in enumerate((*BASE_KINDS, *EXTENDED_KINDS))
        for match in re.finditer(kind.pattern, text, re.ASCII)
        if len(match[1]) >= kind.min_length
    )
    candidates, max_end = [], 0
    for start, rank, end, kind, match_start in matches:
        if rank < len(BASE_KINDS) or end > max_end:
            value = text[start:end]
            digest = hashlib.sha256(value.encode()).hexdigest()[:32]
            span = {"start": start, "end": end, "match_start": match_start}
            candidates.append(
                {
                    "kind": kind,
                    **span,
                    "digest": digest,
                    "looks_live": is_likely_secret(value),
                }
            )
            max_end = max(max_end, end)
    return candidates


def is_likely_secret(value: str) -> bool:
    """Return whether a value has high Shannon entropy, mixes letters and digits, and matches no placeholder pattern."""
    frequencies = [count / len(value) for count in Counter(value).values()]
    has_high_entropy = (
        -sum(p * math.log2(p) for p in frequencies) >= _MIN_BITS_PER_CHARACTER
    )
    has_letters_and_digits = any(map(str.isdigit, value)) and any(
        map(str.isalpha, value)
    )
    return (
        has_high_entropy and has_letters_and_digits and not _PLACEHOLDER.search(value)
    )


def _scan_candidates(docs: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Return each row's key, owner, repository and candidates, materialized so the texts are scanned only once."""

    @F.arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def scan_batch(texts: pa.Array) -> pa.Array:
        # Arrow's linear-time regex filters out most texts. It returns no offsets, so matching texts are rescanned.
        candidates = [[]] * len(texts)
        for index in np.flatnonzero(pc.match_substring_regex(texts, _ANY_KIND)):
            candidates[index] = find_candidates(texts[index].as_py())
        return pa.array(candidates, _CANDIDATES_TYPE)

    ownership_cols = (
        docs[ownership.owner].alias("owner"),
        docs[ownership.repository].alias("repository"),
    )
    return materialize(
        docs.select(
            row_key(docs),
            *ownership_cols,
            scan_batch(text_column(docs)).alias("candidates"),
        )
    )


def _build_findings(candidates: DataFrame, ownership: OwnershipConfig) -> DataFrame:
    """Classify candidates and aggregate them into ``findings`` per ``row``. Rows without candidates are omitted."""
    exploded = candidates.select(
        "row",
        "owner",
        "repository",
        F.posexplode("candidates").alias("number", "candidate"),
    )
    exploded = exploded.select("row", "owner", "repository", "number", "candidate.*")
    by_owner = (
        exploded.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    counts = by_owner.groupBy("digest").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )

    n_owners = F.col("n_owners")
    n_repositories = F.col("n_repositories")
    is_example = (n_owners >= ownership.many_owners) | (n_owners > 1) & (
        n_repositories >= ownership.many_repositories
    )
    verdict = (
        F.when(is_example, "example")
        .when(F.col("looks_live"), "live")
        .otherwise("placeholder")
    )
    is_reported = F.col("kind").isin([kind.name for kind in BASE_KINDS]) | (
        verdict == "live"
    )
    fields = (
        "number",
        "kind",
        "start",
        "end",
        "match_start",
        "digest",
        n_owners,
        n_repositories,
    )
    finding = F.struct(*fields, verdict.alias("verdict"), is_reported.alias("reported"))
    # Materializing the counts gives both join sides a fresh shuffle, so AQE can split partitions skewed by a hot key.
    with_counts = exploded.join(materialize(counts), "digest")
    return with_counts.groupBy("row").agg(
        F.sort_array(F.collect_set(finding)).alias("findings")
    )


def _redact_spans(text: str, spans: Iterable[dict]) -> str:
    """Replace ``spans`` in ``text`` with ``REDACTED``, merging overlaps. The spans must be sorted by start."""
    parts, position = [], 0
    for span in spans:
        if span["start"] >= position:
            parts += [text[position : span["start"]], REDACTED]
        position = max(position, span["end"])
    return "".join(parts) + text[position:]
