"""Jobs that run the corpus operators on a directory of tables and return compact reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
)

from effectframe.functions.features import with_columns_computed_once
from effectframe.llm.chat import digest_transcripts, format_conversations
from effectframe.llm.decontamination import find_leaks, flag_contaminated
from effectframe.llm.jaccard import near_duplicate_groups
from effectframe.llm.language import fit_language_identifier, identify_languages
from effectframe.llm.license_notices import BASE_PHRASES
from effectframe.llm.licenses import scan_licenses
from effectframe.llm.manifest import (
    build_manifest,
    compare_manifests,
    proof_digest,
    verify_rows,
)
from effectframe.llm.mixing import MixConfig, mix_sources
from effectframe.llm.packing import pack_pieces
from effectframe.llm.pii import find_pii
from effectframe.llm.pii_parsers import BASE_PARSERS
from effectframe.llm.quality import QualityModel, fit_quality_model, evaluate_quality
from effectframe.llm.sharding import assign_shards
from effectframe.llm.tokens import tokenize_pieces, resolve_tokenizer_path
from effectframe.llm.urls import UrlRule, build_blocklist, classify_urls
from effectframe.llm.whitening import QuantizationGrid, fit_whitening, whiten
from effectframe.operators.joins import semi_join
from effectframe.sources.tables import read_table
from effectframe.storage.scratch import measure_size, stage_result

TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 1024
END_OF_DOCUMENT = 2

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16

URL_RULES = (
    UrlRule(True, "com"),
    UrlRule(False, "example.com", "/en/"),
    UrlRule(True, "www.example.com", "/en/"),
    UrlRule(False, "net", "/es/"),
    UrlRule(False, "net", "/fr/"),
)

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX_RECIPE = MixConfig(share=1.5, max_epochs=2)

EMBEDDING_GRID = QuantizationGrid(scale=64, zero=1_000_000)
N_COMPONENTS = 16


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds so that accuracy can be measured on ``held_out`` rows.

    ``lang_pred`` is the top prediction even when it is ``rejected`` as too uncertain to filter on.
    """
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out.alias("held_out"), "text", "lang"
    )
    predictions = identify_languages(
        docs.drop("lang"), fit_language_identifier(docs.filter("NOT held_out"))
    )
    prediction_exprs = (
        "best_language AS lang_pred",
        "confidence AS score",
        "rejected",
        "cross_entropy",
    )
    return predictions.selectExpr("doc_id", "held_out", *prediction_exprs)


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces that fit the sequence length, each with a checksum of its token ids."""
    pieces = tokenize_pieces(
        docs,
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT,
    )
    return pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a sequence and offset. The output has a checksum instead of the token ids."""
    pieces = document_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_LENGTH)


def report_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's email, IP address, card and phone counts, a digest of those spans, and all PII spans."""
    base_kinds = [parser.kind for parser in BASE_PARSERS]
    pii_df = find_pii(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans,
                lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    counts = (
        size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in base_kinds
    )
    digest = sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *counts, digest, format_spans(col("spans")).alias("spans")
    )


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base phrase positions and labels, all matched labels, and top score (0 if no match)."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    scanned = with_columns_computed_once(
        scanned,
        base=F.filter("matches", lambda match: match["notice"] < len(BASE_PHRASES)),
    )

    def format_labels(matches_column: str) -> Column:
        return array_join(sort_array(array_distinct(f"{matches_column}.label")), ",")

    return scanned.select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of shards with equal row counts, listing each document's size, checksum, shard and slot.

    ``law`` records that shards are balanced by row count. Changing the shard count moves rows between all shards, so
    ``grown_shard`` is null. Null text counts as zero bytes. Identical texts have the same ``text_group``.
    """
    text = coalesce("text", lit(""))
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "source",
        (octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("text_group"),
    )
    shard_exprs = "'rows' AS law", "shard", "slot", "CAST(NULL AS INT) AS grown_shard"
    return assign_shards(records, N_SHARDS).selectExpr(
        "doc_id", "size", "text_crc32", *shard_exprs, "source", "text_group"
    )


def quality_model_from_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit a quality model whose trusted set is the ``docs`` labelled as good quality and not labelled as toxic."""
    trusted_ids = measure_size(
        labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")
    )
    return fit_quality_model(
        docs, semi_join(docs.select("doc_id", "text"), trusted_ids, ["doc_id"])
    )


def report_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, score and verdict."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return evaluate_quality(
        docs, quality_model_from_labels(docs, read_table(spark, data_dir, "labels"))
    ).drop("text")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a Jaccard threshold of 0.8 on five-word shingles."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains ``benchmark`` items, which ones, and how closely they match."""
    docs = read_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs.select("doc_id"),
        find_leaks(docs, read_table(spark, data_dir, "benchmark")),
    )


def render_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation in the ``chat_events`` log as a transcript with a loss mask."""
    return format_conversations(read_table(spark, data_dir, "chat_events"))


def digest_chats(events: DataFrame) -> DataFrame:
    """Compute sizes and digests of each conversation's turns and training text from its rendered transcript."""
    return digest_transcripts(format_conversations(events))


def report_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the digests of each conversation in ``chat_events``, for comparison across copies or templates."""
    return digest_chats(read_table(spark, data_dir, "chat_events"))


def apply_url_policy(pages: DataFrame, blocklist_df: DataFrame) -> DataFrame:
    """Return each page's host, path, longest match in ``URL_RULES`` and verdict, falling back to the blocklist."""
    return classify_urls(
        pages.select("page_id", "url"), build_blocklist(blocklist_df), URL_RULES
    ).drop("url")


def filter_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each row of ``pages`` by the standard URL rules, falling back to ``blocklist`` if none matches."""
    return apply_url_policy(
        read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "blocklist")
    )


def report_blocked_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each URL in ``pages`` is in ``blocklist``, after canonicalizing the URLs of both tables."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, build_blocklist(read_table(spark, data_dir, "blocklist"))
    )
    return classified.select("page_id", "canonical_url", "verdict")


def audit_copy(docs: DataFrame, copy_df: DataFrame) -> DataFrame:
    """Look up each row of ``copy_df`` by id in the manifest of ``docs`` and verify it against the Merkle root.

    The output has a digest of each proof instead of the full proof.
    """

    def audit() -> DataFrame:
        manifest = build_manifest(docs, DOCUMENT_COLUMNS)
        root = lit(manifest.root).cast("string").alias("root")
        proof = proof_digest("proof").alias("proof_sha256")
        return verify_rows(manifest, copy_df).select(
            "doc_id", "leaf", "subroot", root, proof, "folded_root", "verified"
        )

    return stage_result(docs.sparkSession, audit).frame


def audit_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which rows of ``mirror``, an external copy of ``documents``, are unmodified."""
    return audit_copy(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "mirror")
    )


def report_mirror_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ids of rows that were removed, added or modified in ``mirror`` relative to ``documents``."""
    versions = read_table(spark, data_dir, "documents"), read_table(
        spark, data_dir, "mirror"
    )

    def compare() -> DataFrame:
        return compare_manifests(
            *(build_manifest(docs, DOCUMENT_COLUMNS) for docs in versions)
        )

    return stage_result(spark, compare).frame


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, its source's word count and target, and the words it adds to the mix."""
    weight = get(
        lit(list(SOURCE_WEIGHTS)), (col("ordinal") % len(SOURCE_WEIGHTS)).cast("int")
    )
    docs = read_table(spark, data_dir, "documents")
    mixed = stage_result(
        spark, lambda: mix_sources(docs, weight, MIX_RECIPE).documents
    ).frame
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid vector and top principal component, with the whitened value and fit statistics."""
    embeddings = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    whitening = fit_whitening(embeddings, N_COMPONENTS, EMBEDDING_GRID)
    exploded = whiten(embeddings, whitening).select(
        "vec_id", "deviation", posexplode("whitened").alias("at", "value")
    )
    return exploded.select(
        "vec_id",
        (col("at") + 1).alias("component"),
        lit(whitening.n).cast("long").alias("n"),
        "deviation",
        col("value").alias("whitened"),
        get(lit(whitening.explained.tolist()).cast("array<double>"), "at").alias(
            "explained"
        ),
        lit(whitening.identity_error).alias("identity_error"),
    )
