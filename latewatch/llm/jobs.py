"""Jobs that run the operators on a source folder's ``documents``, ``pages``, ``labels`` and ``benchmark`` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from latewatch.llm.decontamination import WinnowingConfig, find_contamination
from latewatch.llm.html_extraction import extract_main_text
from latewatch.llm.jaccard_join import jaccard_join
from latewatch.llm.language_id import fit_language_identifier, identify_languages
from latewatch.llm.license_scan import UNKNOWN, fit_license_classifier, scan_licenses
from latewatch.llm.packing import assemble_sequences, pack_pieces
from latewatch.llm.quality_classifier import BoostingConfig, score_quality
from latewatch.llm.quality_rules import evaluate_quality
from latewatch.llm.secret_scan import BASE_KINDS, reported_matches, scan_secrets
from latewatch.llm.sharding import (
    SHARD_BYTES,
    build_directory,
    document_bytes,
    write_shards,
)
from latewatch.llm.tokenizing import load_tokenizer, token_pieces
from latewatch.sources.scratch import create_scratch_folder
from latewatch.sources.warehouse import Warehouse

SEQUENCE_TOKENS = 4096
# This tokenizer drops whitespace, so it can be applied word by word.
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the isolation forest."""
    warehouse = Warehouse(spark, source)
    verdicts = evaluate_quality(
        warehouse.read("documents"), read_quality_labels(warehouse)
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def near_duplicate_groups(
    spark: SparkSession,
    source: str,
    threshold: float = 0.75,
    shingle_words: int = 5,
    count_links: bool = True,
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return jaccard_join(
        Warehouse(spark, source).read("documents"),
        threshold,
        shingle_words,
        count_links,
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract the main text of each web page, removing navigation, ads, comments and markup."""
    extracted = extract_main_text(Warehouse(spark, source).read("pages"))
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_shards(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write documents to the new folder ``target`` in shards of at most ``max_bytes`` and return the shard assignments."""
    docs = Warehouse(spark, source).read("documents")
    directory = build_directory(docs, max_bytes)
    written_docs = write_shards(docs, directory, target or create_scratch_folder(spark))
    assignments = written_docs.select(
        "doc_id", document_bytes(written_docs), written_docs[-1].alias("shard_id")
    )
    shards = directory.shards.selectExpr(
        "shard_id",
        "substring(bin(shard_id), 2) AS hash_prefix",
        "n_bytes AS shard_bytes",
        "oversized",
    )
    return assignments.join(shards, "shard_id").select(
        "doc_id", "n_bytes", *shards.columns
    )


def packing_plan(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return the position of each document piece after packing into 4096-token sequences."""
    return plan_packing(Warehouse(spark, source).read("documents"), tokenizer_folder)


def training_sequences(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences and return each sequence's token ids."""
    pieces = _tokenize_documents(
        Warehouse(spark, source).read("documents"), tokenizer_folder
    )
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS))


def quality_scores(
    spark: SparkSession,
    source: str,
    min_score: float = 0.7,
    max_rows: int = BoostingConfig.max_rows,
) -> DataFrame:
    """Score document quality with boosted trees trained on up to ``max_rows`` labelled rows outside the holdout set."""
    warehouse = Warehouse(spark, source)
    labels = warehouse.read("labels").filter(~is_held_out())
    scores = score_quality(
        warehouse.read("documents"), labels, boosting=BoostingConfig(max_rows=max_rows)
    )
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    return scores.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def benchmark_overlap(
    spark: SparkSession, source: str, window: int = WinnowingConfig.window
) -> DataFrame:
    """Count the words in each document that are covered by a ``window``-word match with a benchmark item."""
    warehouse = Warehouse(spark, source)
    contamination = find_contamination(
        warehouse.read("documents"),
        warehouse.read("benchmark"),
        WinnowingConfig(window, (window + 1) // 2),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language with models trained on the documents outside the holdout set.

    The prediction is always the nearest trained language; ``rejected`` flags texts that match none of them well.
    """
    docs = Warehouse(spark, source).read("documents")
    predictions = identify_languages(
        docs, fit_language_identifier(docs.filter(~is_held_out()))
    )
    prediction_columns = (
        F.col("nearest").alias("lang_pred"),
        F.col("confidence").alias("score"),
    )
    return predictions.select(
        "doc_id",
        is_held_out().alias("held_out"),
        *prediction_columns,
        "rejected",
        "bits",
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Return the license families declared in each document's paragraphs, along with the most probable one."""
    docs = Warehouse(spark, source).read("documents")
    confirmed = F.filter("findings", lambda finding: finding.confirmed)
    best_match = F.array_max(
        F.transform(
            confirmed, lambda finding: F.struct(finding.probability, finding.family)
        )
    )
    best_match = best_match.cast("struct<probability: double, family: string>")
    return scan_licenses(docs, fit_license_classifier(docs)).select(
        "doc_id",
        F.coalesce(best_match.family, F.lit(UNKNOWN)).alias("license"),
        best_match.probability.alias("probability"),
        F.array_join("licenses", ",").alias("licenses"),
        F.size(confirmed).cast("long").alias("n_confirmed"),
        (F.size("findings") - F.size(confirmed)).cast("long").alias("n_unconfirmed"),
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts per base kind and per verdict.

    The span of an assignment runs from the start of its name to the end of its value.
    """

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_findings(field: str, value: str) -> Column:
        return (
            F.size(F.filter("findings", lambda finding: finding[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    base_kinds = [kind.name for kind in BASE_KINDS]
    spans = reported_matches(F.col("findings"))
    return scan_secrets(Warehouse(spark, source).read("documents")).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in base_kinds),
        F.sha2(
            format_spans(F.filter(spans, lambda span: span.kind.isin(base_kinds))), 256
        ).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        *(
            count_findings("verdict", verdict)
            for verdict in ("live", "example", "placeholder")
        ),
    )


def plan_packing(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Tokenize and pack ``docs``, replacing each piece's token ids with their CRC-32 checksum."""
    pieces = (
        _tokenize_documents(docs, tokenizer_folder)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return pack_pieces(pieces, SEQUENCE_TOKENS)


def read_quality_labels(warehouse: Warehouse) -> DataFrame | None:
    return warehouse.read("labels") if warehouse.has("labels") else None


def is_held_out() -> Column:
    """Flag a deterministic 25% of ids as the holdout set, used only for evaluation. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _tokenize_documents(docs: DataFrame, tokenizer_folder: str | None) -> DataFrame:
    tokenizer = load_tokenizer(TOKENIZER, tokenizer_folder)
    return token_pieces(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True)


JOBS = (
    page_texts,
    document_languages,
    quality_verdicts,
    quality_scores,
    near_duplicate_groups,
    benchmark_overlap,
    document_licenses,
    secret_spans,
    document_shards,
    packing_plan,
    training_sequences,
)
