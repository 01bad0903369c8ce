"""Jobs that run each operator on a full table in a data directory, with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.corpus import read_corpus, utf8
from footfall.llm.fingerprints import fingerprint
from footfall.llm.hard_negatives import mine_hard_negatives
from footfall.llm.language import identify_languages, train_language_filters
from footfall.llm.minhash import SimilarityConfig
from footfall.llm.mixing import MixConfig, plan_mix, cyclic_weights
from footfall.llm.near_duplicates import group_near_duplicates
from footfall.llm.packing import pack_documents
from footfall.llm.prefix_trie import (
    build_prefix_trie,
    drop_contained_conversations,
    with_first_use_flag,
    with_last_turns,
)
from footfall.llm.quality_model import (
    co_train,
    extract_document_features,
    score_documents,
)
from footfall.llm.quality_rules import BASE_RULES, first_failed_rule, evaluate_documents
from footfall.llm.repeats import bytes_outside_spans, with_repeated_spans
from footfall.llm.simhash import SimHashConfig, group_by_simhash, drop_near_duplicates
from footfall.llm.token_files import read_token_files, write_token_files
from footfall.llm.tokenizing import Vocabulary
from footfall.llm.warc import read_archives, resolve_revisits, write_archives
from footfall.session import new_scratch_path, staged
from footfall.sources.tables import DataDir

PACKING_VOCABULARY = Vocabulary("byte_bpe_50k.json", end_id=0)
EXPORT_VOCABULARY = Vocabulary("word_bpe_49k.json", end_id=1)
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def training_mix() -> MixConfig:
    """Return the mix config: cyclic source weights 3, 1, 2; 150% of the corpus; 2 epochs max."""
    return MixConfig(cyclic_weights(3, 1, 2), scale=1.5, max_epochs=2)


def is_held_out() -> Column:
    """Flag the 25% of ids whose labels are held out from training for model evaluation."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def is_anchor() -> Column:
    """Flag the 1% of vectors used as anchors for triplet mining."""
    return F.col("vec_id") % 100 == 0


def document_languages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Train language filters on the training split and identify every document's language."""
    docs = read_corpus(spark, data_dir).withColumn("held_out", is_held_out())
    filters = train_language_filters(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), filters).drop(
        "text"
    )


def source_mix(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return the number of words each document contributes to the mix, with its source's target."""
    return plan_mix(read_corpus(spark, data_dir), training_mix())


def archived_pages(
    spark: SparkSession, data_dir: DataDir, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in `folder` (default: scratch space) and read the records back.

    Sizes and digests are computed from the stored payloads. Revisit records inherit them from the
    original response.
    """
    folder = folder or new_scratch_path(spark, "archives")
    write_archives(read_corpus(spark, data_dir, "pages"), folder)
    payload_cols = {
        "payload_bytes": F.length("payload").cast("bigint"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = read_archives(spark, folder).withColumns(payload_cols)
    metadata_df = records.select(
        "page_id", "record_type", "record_id", "original_record_id", *payload_cols
    )
    resolved_df = resolve_revisits(staged(metadata_df, "records"), list(payload_cols))
    return resolved_df.select("page_id", *payload_cols, "record_type", "refers_to")


def packed_pieces(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Pack all documents into 1,024-token sequences, with a token id checksum for each piece."""
    return pack_documents(read_corpus(spark, data_dir), PACKING_VOCABULARY).select(
        "doc_id",
        "start",
        "length",
        _token_ids_checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def exported_tokens(
    spark: SparkSession, data_dir: DataDir, folder: str | None = None
) -> DataFrame:
    """Write all documents' token ids to `folder` (default: scratch space) and read them back."""
    folder = folder or new_scratch_path(spark, "token-files")
    write_token_files(read_corpus(spark, data_dir), EXPORT_VOCABULARY, folder)
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", _token_ids_checksum()
    )


def repeated_passages(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Measure each document's coverage by repeated 200-byte substrings and hash the remainder."""
    spans_df = with_repeated_spans(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return spans_df.select(
        "doc_id",
        F.length(utf8()).cast("bigint").alias("n_bytes"),
        F.expr(
            "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed"
        ),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(bytes_outside_spans(), 256).alias("kept_sha256"),
    )


def rule_verdicts(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each document's basic metrics, whether it fails a base rule and whether it is kept."""
    metrics = {name: F.col(name) for name in REPORTED_MEASURES}
    base_failed = first_failed_rule(BASE_RULES, metrics).isNotNull()
    evaluated_df = evaluate_documents(read_corpus(spark, data_dir), REPORTED_MEASURES)
    return evaluated_df.select(
        "doc_id", *metrics, base_failed.alias("base_failed"), "kept"
    )


def quality_scores(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Co-train on the labels that are not held out, and score every document."""
    features_df = extract_document_features(read_corpus(spark, data_dir))
    model = co_train(
        features_df, read_corpus(spark, data_dir, "labels").filter(~is_held_out())
    )
    flag_cols = {"kept": F.col("score") >= 0.5, "held_out": is_held_out()}
    return score_documents(features_df, model).withColumns(flag_cols)


def document_fingerprints(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fingerprint every document. Equal texts get equal fingerprints."""
    return read_corpus(spark, data_dir).select(
        "doc_id", fingerprint().alias("fingerprint")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group documents whose sets of two-word shingles are at least 80% similar."""
    return group_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def simhash_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group documents whose SimHashes of four-word shingles differ in at most four bits."""
    return group_by_simhash(
        read_corpus(spark, data_dir), SimHashConfig(shingle_words=4)
    )


def simhash_survivors(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Deduplicate the corpus, keeping one full document from each of the `simhash_groups`."""
    return drop_near_duplicates(
        read_corpus(spark, data_dir), simhash_groups(spark, data_dir)
    )


def training_triplets(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Mine five positives per anchor embedding and ten hard negatives per positive."""
    return mine_hard_negatives(read_corpus(spark, data_dir, "embeddings"), is_anchor())


def conversation_prefixes(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each distinct conversation prefix with its last turn and conversation count."""
    turns = read_corpus(spark, data_dir, "conversations")
    return with_last_turns(build_prefix_trie(turns).nodes, turns)


def training_turns(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Drop conversations contained in another, and flag the first use of each remaining turn."""
    turns = read_corpus(spark, data_dir, "conversations")
    return with_first_use_flag(drop_contained_conversations(turns))


def _token_ids_checksum() -> Column:
    return F.crc32("ids").alias("ids_crc32")
